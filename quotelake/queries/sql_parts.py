"""DuckDB SQL fragments shared across queries."""

from quotelake.functions.labels import MARKET_CAP_BANDS, SMALLEST_BAND
from quotelake.schemas import BULK_TO_HISTORY, HISTORY_COLUMNS, MEASURES, RECORD_KEYS

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"


def utc_day(timestamp: str = "ingestion_timestamp") -> str:
    """Convert a timestamp to its UTC date."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def utc_start(grain: str, timestamp: str = "ingestion_timestamp") -> str:
    """Truncate a timestamp in UTC to the unit given by the SQL expression `grain`."""
    return f"timezone('UTC', date_trunc({grain}, timezone('UTC', {timestamp})))"


def utc_format(timestamp: str, pattern: str) -> str:
    """Format a timestamp as a string in UTC."""
    return f"strftime(timezone('UTC', {timestamp}), '{pattern}')"


def strip_whitespace(expr: str) -> str:
    """Strip leading and trailing whitespace."""
    return rf"regexp_replace({expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def as_double(expr: str) -> str:
    """Cast a numeric string to DOUBLE, or null if it is invalid."""
    pattern = rf"(?i)\s*({_DECIMAL_PATTERN}|[+-]?inf(inity)?)\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def as_bigint(expr: str) -> str:
    """Cast a numeric string to BIGINT, or null if its value is not an integer."""
    decimal_expr = f"TRY_CAST({expr} AS DECIMAL(38, 18))"
    is_integer = rf"regexp_full_match({expr}, '(?i)\s*{_DECIMAL_PATTERN}\s*') AND {decimal_expr} = trunc({decimal_expr})"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({decimal_expr} AS BIGINT) END"


def as_column_type(expr: str, column: str) -> str:
    """Cast a string to the data type of the given history column."""
    if column == "rank":
        return as_bigint(expr)
    return as_double(expr) if column in MEASURES else expr


def json_object(expr: str) -> str:
    """Parse a string as JSON, or null if it is not a valid JSON object."""
    return (
        f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"
    )


def record_list(expr: str) -> str:
    """Extract the list of records from a JSON envelope, or null if the envelope is invalid."""
    data = f"json_extract({json_object(expr)}, '$.data[*]')"
    all_objects = f"list_bool_and([coalesce(json_type(item) = 'OBJECT', false) FOR item IN {data}])"
    return f"CASE WHEN {all_objects} THEN {data} END"


def explode_records(relation: str, json_col: str) -> str:
    """Explode a relation's valid JSON envelopes into one row per `record`, with its `record_no`."""
    records_query = f"SELECT *, {record_list(json_col)} AS records FROM {relation}"
    unnested = "unnest(records) AS record, generate_subscripts(records, 1)::INT - 1 AS record_no"
    return f"(SELECT * EXCLUDE (records), {unnested} FROM ({records_query}))"


def replace_nan_with_null(table: str, measures: tuple[str, ...] = MEASURES) -> str:
    """Replace NaN with null in a table's measure columns."""
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in measures
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def all_finite_positive(*measures: str) -> str:
    """Build a predicate checking that all `measures` are finite and positive."""
    return " AND ".join(f"isfinite({name}) AND {name} > 0" for name in measures)


def select_valid_measures(table: str, *measures: str) -> str:
    """Select rows with a non-null id and timestamp and finite, positive `measures`."""
    return f"(SELECT * FROM {table} WHERE {KEYS_NOT_NULL} AND {all_finite_positive(*measures)})"


def get_price_points(table: str, price_col: str = "price_usd") -> str:
    """Select the maximum valid price per id and timestamp."""
    return f"""(
        SELECT id, ingestion_timestamp, max({price_col}) AS price_usd
        FROM {select_valid_measures(table, price_col)} GROUP BY ALL)"""


def get_latest_per_day(relation: str, *measures: str) -> str:
    """Select the latest `measures` per id and UTC date."""
    tiebreakers = ", ".join(f"{name} DESC" for name in measures)
    return f"""(
        SELECT id, {utc_day()} AS reference_date, {", ".join(measures)} FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY id, reference_date ORDER BY ingestion_timestamp DESC, {tiebreakers}) = 1)"""


def daily_measures(*measures: str) -> str:
    """Select the latest valid `measures` per id and UTC date from the history table."""
    return get_latest_per_day(
        select_valid_measures("asset_history", *measures), *measures
    )


def status(change_expr: str = "change_percent24_hr") -> str:
    """Classify a price change as UP, DOWN or STABLE."""
    return f"if({change_expr} > 0, 'UP', if({change_expr} < 0, 'DOWN', 'STABLE'))"


def band(market_cap_expr: str = "market_cap_usd") -> str:
    """Map a market cap to its band."""
    cases = (
        f"if({market_cap_expr} >= {threshold:e}, '{name}', NULL)"
        for name, threshold in MARKET_CAP_BANDS.items()
    )
    return f"coalesce({', '.join(cases)}, '{SMALLEST_BAND}')"


KEYS_NOT_NULL = "id IS NOT NULL AND ingestion_timestamp IS NOT NULL"

HISTORY = replace_nan_with_null("asset_history")

NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("ingestion_timestamp", "source_file", *HISTORY_COLUMNS)
)

LATEST = f"""(
    SELECT * FROM {HISTORY}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1)"""

DAILY_LATEST = f"""(
    SELECT *, {utc_day()} AS day FROM {HISTORY} WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY {NEWEST_FIRST}) = 1)"""

PRICE_POINTS = get_price_points("asset_history")

RETURNS = f"""(
    WITH closes AS MATERIALIZED {daily_measures("price_usd")}
    SELECT today.id, today.reference_date, today.price_usd AS close_usd,
           ln(today.price_usd / yesterday.price_usd) AS log_return
    FROM closes today LEFT JOIN closes yesterday
      ON today.id = yesterday.id AND today.reference_date = yesterday.reference_date + 1)"""

IS_SUSPICIOUS = """(price_usd <= 0 OR rank < 1 OR supply < 0 OR market_cap_usd < 0
    OR volume_usd24_hr < 0 OR supply > max_supply)"""

TYPED_RECORD = ", ".join(
    f"""{as_column_type(f"(record ->> '{key}')", column)} AS {column}"""
    for key, column in RECORD_KEYS.items()
)

FILE_LINEAGE = """string_split(file_path, '/')[-5] AS asset_id_param,
    string_split(file_path, '/')[-1] AS source_file, modified_at AS ingestion_timestamp"""

INGESTION_METADATA = f"'quote_api' AS source, {utc_day()} AS ingestion_date"

RAW_RECORDS = explode_records("raw_files", "file_text")

RAW_HISTORY_ROWS = f"""(
    SELECT {TYPED_RECORD}, {FILE_LINEAGE}, {INGESTION_METADATA} FROM {RAW_RECORDS})"""

IS_VALID_RESPONSE = (
    f"coalesce(status = 200 AND {record_list('body')} IS NOT NULL, false)"
)

WATCH_LIST = f"""list_filter(
    [{strip_whitespace("entry")} FOR entry IN string_split(coalesce(asset_ids, ''), ',')],
    lambda entry: entry <> '')"""

STARTABLE_RUNS = """(
    SELECT * FROM ingest_runs WHERE run_mode = 'per_asset' AND has_api_key AND base_url <> '')"""

WATCHED_ASSETS = f"(SELECT DISTINCT run_id, unnest({WATCH_LIST}) AS asset_id_param FROM {STARTABLE_RUNS})"

BULK_MEASURES = tuple(
    bulk_col
    for bulk_col, history_col in BULK_TO_HISTORY.items()
    if history_col in MEASURES
)

_CSV_VALUES = {
    **{
        bulk_col: as_column_type(f"fields[{index}]", history_col)
        for index, (bulk_col, history_col) in enumerate(
            BULK_TO_HISTORY.items(), start=1
        )
    },
    "ingestion_timestamp": r"""CASE WHEN regexp_full_match(
        fields[13], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN TRY_CAST(fields[13] AS TIMESTAMPTZ) END""",
    "ingestion_date": r"""CASE WHEN regexp_full_match(fields[14], '\d{4}-\d\d-\d\d')
        THEN TRY_CAST(fields[14] AS DATE) END""",
    "source": "fields[15]",
}

CSV_RECORDS = rf"""(
    WITH lines AS (
        SELECT file_path, regexp_replace(unnest(regexp_extract_all(
            regexp_replace(file_text, '^[^\n]*\n?', ''),
            '(?:"[^"]*"?|[^"\n])+')), '\r$', '') AS line
        FROM refined_files),
    split AS (
        SELECT file_path, len(regexp_extract_all(line, '"')) % 2 = 1 AS unclosed,
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
        FROM lines WHERE line <> ''),
    typed AS (
        SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in _CSV_VALUES.items())}
        FROM split)
    SELECT * EXCLUDE (fields, unclosed), unclosed OR len(fields) <> 15 AS misshapen,
           NOT misshapen AND list_count(fields)
               > {" + ".join(f"({name} IS NOT NULL)::INT" for name in _CSV_VALUES)} AS mistyped
    FROM typed)"""
