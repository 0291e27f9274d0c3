"""Ingestion queries: load history tables from run configs, API responses and lake files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, exists, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from quotelake.functions import envelope
from quotelake.lake import Lake, LakeLayout
from quotelake.operators.joins import null_safe_join
from quotelake.plans import bulk, gates, maintenance, transform
from quotelake.plans.per_asset import ingest_per_asset, load_responses, unfinished_runs
from quotelake.plans.quarantine import quarantine_responses
from quotelake.queries import sql_parts as sql
from quotelake.schemas import (
    BULK_COLUMNS,
    BULK_SCHEMA,
    BULK_TO_HISTORY,
    HISTORY_COLUMNS,
    PROCESSED_COLUMNS,
    RAW_PATH,
    RECORD_NO,
    RESPONSE_ID,
)
from quotelake.session import small_file_settings, materialize, materialized
from quotelake.sinks import raw
from quotelake.sinks.processed import processed_layer, read_processed
from quotelake.sinks.refined import refined_reader, write_refined
from quotelake.sinks.views import with_history_column_names
from quotelake.sources.datasets import dataset_path, read_dataset
from quotelake.sources.runs import bulk_requests, per_asset_requests
from quotelake.sources.service import (
    RecordedService,
    deduplicate_responses,
    with_rejection_reason,
)

# Columns for fields that the API added after the history schema was defined.
LATER_COLUMNS = ("fully_diluted_usd", "listing_tier", "api_revision")

_FILE_NAME = f"""'quotes_' || asset_id_param || '_'
    || {sql.utc_format("fetched_at", "%Y%m%d_%H%M%S")} || '.json'"""

_ANSWER_ROWS = f"""
    SELECT {sql.TYPED_RECORD}, asset_id_param, {_FILE_NAME} AS source_file,
           fetched_at AS ingestion_timestamp, {sql.INGESTION_METADATA}
    FROM {sql.explode_records("answers", "body")}"""

_SUCCESSFUL_PAGES = f"""(
    SELECT *, max(fetched_at) OVER attempt AS ingestion_timestamp
    FROM (SELECT DISTINCT * FROM bulk_responses) JOIN ingest_runs USING (run_id)
    WHERE run_mode = 'bulk'
    WINDOW attempt AS (PARTITION BY run_id, attempt_no)
    QUALIFY bool_and({sql.IS_VALID_RESPONSE}) OVER attempt)"""


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URLs for per-asset and bulk runs."""
    runs = read_dataset(spark, data_dir, "ingest_runs")
    return per_asset_requests(runs).unionByName(bulk_requests(runs))


def _form_encode_sql(text: str) -> str:
    return f"replace(replace(replace(url_encode({text}), '%20', '+'), '%2A', '*'), '~', '%7E')"


REQUEST_PLAN_SQL = f"""
    WITH listed AS (
        SELECT *, {sql.WATCH_LIST} AS requests, 0 AS pages_per_request FROM {sql.STARTABLE_RUNS}
        UNION ALL
        SELECT *, [coalesce(asset_ids, '') FOR page IN range(coalesce(page_count, 1))], 1
        FROM ingest_runs WHERE run_mode = 'bulk'),
    requests AS (
        SELECT *, unnest(requests) AS ids, generate_subscripts(requests, 1)::INT - 1 AS request_no,
               coalesce(page_limit, 100) AS page_size
        FROM listed)
    SELECT run_id, request_no, run_mode, ids,
           coalesce(nullif(base_url, ''), 'https://api.quotes.example/v1/assets')
           || '?search=' || {_form_encode_sql("coalesce(search_text, '')")}
           || '&ids=' || {_form_encode_sql("ids")} || '&limit=' || page_size || '&offset='
           || (coalesce(page_offset, 0) + pages_per_request * request_no * page_size) AS url
    FROM requests"""


def resume_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URLs needed to resume interrupted or partially failed per-asset runs."""
    runs = read_dataset(spark, data_dir, "ingest_runs")
    responses = with_rejection_reason(read_dataset(spark, data_dir, "asset_responses"))
    return per_asset_requests(unfinished_runs(runs, responses)).select(
        "run_id", "ids", "url"
    )


RESUME_REQUEST_PLAN_SQL = f"""
    WITH delivered AS (
        SELECT run_id, asset_id_param AS ids FROM asset_responses WHERE {sql.IS_VALID_RESPONSE})
    SELECT DISTINCT run_id, ids, url FROM ({REQUEST_PLAN_SQL})
    ANTI JOIN delivered USING (run_id, ids) WHERE run_mode = 'per_asset'"""


def per_asset_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run per-asset ingestion on recorded responses and return the history table."""
    lake = Lake.scratch(spark)
    service = RecordedService(read_dataset(spark, data_dir, "asset_responses"))
    ingest_per_asset(read_dataset(spark, data_dir, "ingest_runs"), service, lake)
    return lake.history.read().select(*HISTORY_COLUMNS)


PER_ASSET_INGEST_SQL = f"""
    WITH answers AS (
        SELECT DISTINCT * FROM asset_responses
        SEMI JOIN {sql.WATCHED_ASSETS} USING (run_id, asset_id_param)
        WHERE status = 200)
    {_ANSWER_ROWS}"""


def bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bulk ingestion on recorded responses and return the bulk history table."""
    lake = Lake.scratch(spark)
    service = RecordedService(read_dataset(spark, data_dir, "bulk_responses"))
    bulk.ingest_bulk(read_dataset(spark, data_dir, "ingest_runs"), service, lake)
    return lake.bulk_history.read().select(*BULK_COLUMNS)


def _bulk_value_sql(name: str) -> str:
    key = f"[key FOR key IN json_keys(record) IF lower({sql.strip_whitespace('key')}) = '{name}'][-1]"
    return f"nullif(record ->> ('/' || {key}), '')"


BULK_INGEST_SQL = f"""
    WITH texts AS (
        SELECT {", ".join(f"{_bulk_value_sql(name)} AS {name}" for name in BULK_TO_HISTORY)},
               ingestion_timestamp
        FROM {sql.explode_records(_SUCCESSFUL_PAGES, "body")})
    SELECT {", ".join(f"{sql.as_column_type(name, history_col)} AS {name}" for name, history_col in BULK_TO_HISTORY.items())},
           ingestion_timestamp, {sql.utc_day()} AS ingestion_date, 'quote_api' AS source
    FROM texts"""


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid per-asset responses and return them with their rejection reasons."""
    responses = read_dataset(spark, data_dir, "asset_responses")
    rejects = quarantine_responses(
        with_rejection_reason(responses), Lake.scratch(spark)
    ).read()
    return rejects.select(
        "response_id", "run_id", "asset_id_param", "status", "fetched_at", "reason"
    )


RESPONSE_REJECTS_SQL = f"""
    SELECT DISTINCT response_id, run_id, asset_id_param, status, fetched_at,
           CASE WHEN status IS NULL THEN 'no_answer'
                WHEN status <> 200 THEN 'http_status'
                WHEN {sql.json_object("body")} IS NULL THEN 'invalid_json'
                WHEN len(json_keys({sql.json_object("body")})) = 0 THEN 'empty_object'
                ELSE 'no_records' END AS reason
    FROM asset_responses WHERE NOT {sql.IS_VALID_RESPONSE}"""


def archive_by_asset_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive per-asset responses partitioned by asset, year, month and day, and read them back."""
    location = Lake.scratch(spark).asset_archive
    responses = deduplicate_responses(read_dataset(spark, data_dir, "asset_responses"))
    raw.archive_by_asset(with_rejection_reason(responses), location)
    folder_day = concat_ws("/", "year", "month", "day").alias("folder_day")
    return raw.read_asset_archive(spark, location).select(
        "response_id", "asset_id_param", folder_day, "file_name", "fetched_at", "body"
    )


ARCHIVE_BY_ASSET_DATE_SQL = f"""
    SELECT DISTINCT response_id, asset_id_param,
           {sql.utc_format("fetched_at", "%Y/%m/%d")} AS folder_day,
           {_FILE_NAME} AS file_name, fetched_at, body
    FROM asset_responses WHERE status = 200 AND len(json_keys({sql.json_object("body")})) > 0"""


def history_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive per-asset responses, then rebuild the history table from the archive alone."""
    lake = Lake.scratch(spark)
    responses = deduplicate_responses(read_dataset(spark, data_dir, "asset_responses"))
    raw.archive_by_asset(with_rejection_reason(responses), lake.asset_archive)
    maintenance.replay_archive(raw.read_asset_archive(spark, lake.asset_archive), lake)
    return lake.history.read().select(*HISTORY_COLUMNS)


HISTORY_FROM_ARCHIVE_SQL = f"""
    WITH answers AS (SELECT DISTINCT * FROM asset_responses WHERE status = 200) {_ANSWER_ROWS}"""


def archive_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each bulk run's first attempt, apply its reruns, and return the resulting archive."""
    location = Lake.scratch(spark).run_archive
    runs = read_dataset(spark, data_dir, "ingest_runs")
    pages = RecordedService(
        read_dataset(spark, data_dir, "bulk_responses")
    ).fetch_pages(runs)
    # Materialize the replayed pages to avoid reshuffling the response bodies on every read.
    with materialized(pages) as materialized_pages:
        attempts = bulk.check_attempts(materialized_pages, runs)
        for predicate in ("attempt_no <= 1", "attempt_no > 1"):
            bulk.archive_attempts(
                materialized_pages.filter(predicate),
                attempts.filter(predicate),
                location,
            )
    return raw.read_run_archive(spark, location).select(
        "response_id",
        "run_id",
        "attempt_no",
        "page_no",
        "run_date",
        "run_stamp",
        "body",
    )


ARCHIVE_BY_RUN_SQL = f"""
    SELECT response_id, run_id, attempt_no, page_no,
           {sql.utc_format("logical_ts", "%Y%m%d")} AS run_date,
           {sql.utc_format("logical_ts", "%Y%m%dT%H%M%S")} AS run_stamp, body
    FROM {_SUCCESSFUL_PAGES} QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY run_id)"""


def transform_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw JSON layer into processed Parquet and return the main columns."""
    raw_files = read_dataset(spark, data_dir, "raw_files")
    processed = transform.transform_raw_layer(raw_files, Lake.scratch(spark))
    missing_columns = dict.fromkeys(
        set(LATER_COLUMNS) - set(processed.columns), lit(None).cast("string")
    )
    return processed.withColumns(missing_columns).select(
        *PROCESSED_COLUMNS, *LATER_COLUMNS
    )


TRANSFORM_RAW_FILES_SQL = f"""
    SELECT {sql.TYPED_RECORD}, {sql.FILE_LINEAGE},
           record ->> 'fullyDilutedUsd' AS fully_diluted_usd,
           record ->> 'listingTier' AS listing_tier, record ->> 'APIRevision' AS api_revision
    FROM {sql.RAW_RECORDS}"""


def load_processed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table, append a processed batch with new columns, and return the table."""
    history = Lake.scratch(spark).history
    history.append(read_dataset(spark, data_dir, "asset_history"))
    batch = read_processed(spark, dataset_path(data_dir, "processed_batch"))
    transform.append_processed(batch, history)
    df = history.read()
    return df.select(*HISTORY_COLUMNS, *df.drop(*HISTORY_COLUMNS).columns)


LOAD_PROCESSED_BATCH_SQL = f"""
    SELECT * FROM asset_history
    UNION ALL BY NAME
    SELECT *, {sql.INGESTION_METADATA} FROM processed_batch"""


def load_refined_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the refined CSV files that pass schema validation and return the bulk history table."""
    lake = Lake.scratch(spark)
    bulk.load_refined_files(read_dataset(spark, data_dir, "refined_files"), lake)
    return lake.bulk_history.read().select(*BULK_COLUMNS)


LOAD_REFINED_CSV_SQL = f"""
    SELECT {", ".join(BULK_COLUMNS)} FROM {sql.CSV_RECORDS}
    QUALIFY NOT bool_or(misshapen OR mistyped) OVER (PARTITION BY file_path)"""


def refined_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bulk history to CSV and read it back, keeping timestamps and dates as strings."""
    location = Lake.scratch(spark).refined
    write_refined(read_dataset(spark, data_dir, "bulk_history"), location)
    string_columns = ("ingestion_timestamp", "ingestion_date")
    fields = [
        StructField(f.name, StringType()) if f.name in string_columns else f
        for f in BULK_SCHEMA
    ]
    return refined_reader(spark, StructType(fields)).load(location)


REFINED_CSV_EXPORT_SQL = f"""
    SELECT * REPLACE (
        nullif(id, '') AS id, nullif(symbol, '') AS symbol, nullif(name, '') AS name,
        nullif(explorer, '') AS explorer, nullif(source, '') AS source,
        {sql.utc_format("ingestion_timestamp", "%Y-%m-%dT%H:%M:%S.%f+00:00")}
            AS ingestion_timestamp,
        ingestion_date::VARCHAR AS ingestion_date)
    FROM {sql.replace_nan_with_null("bulk_history", sql.BULK_MEASURES)}"""


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw layer into the history table and return the refreshed latest view."""
    lake = Lake.scratch(spark)
    lake.history.append(read_dataset(spark, data_dir, "asset_history"))
    transform.refresh_gold(read_dataset(spark, data_dir, "raw_files"), lake)
    return with_history_column_names(spark.table(lake.latest_view)).select(
        "id",
        "rank",
        "symbol",
        "price_usd",
        "market_cap_usd",
        "change_percent24_hr",
        "source_file",
        "ingestion_timestamp",
        "price_status",
        "market_cap_band",
    )


RAW_TO_GOLD_SQL = f"""
    SELECT id, rank, symbol, price_usd, market_cap_usd, change_percent24_hr, source_file,
           ingestion_timestamp, {sql.status()} AS price_status, {sql.band()} AS market_cap_band
    FROM (FROM {sql.HISTORY} UNION ALL FROM {sql.RAW_HISTORY_ROWS})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1"""


def shared_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both run modes into one existing table; return history, refined and processed rows."""
    lake = Lake.scratch(spark, LakeLayout(history_table="quotes", bulk_table="quotes"))
    lake.history.append(read_dataset(spark, data_dir, "asset_history"))
    load_responses(
        deduplicate_responses(read_dataset(spark, data_dir, "asset_responses")), lake
    )
    service = RecordedService(read_dataset(spark, data_dir, "bulk_responses"))
    bulk.ingest_bulk(read_dataset(spark, data_dir, "ingest_runs"), service, lake)

    def select_output_columns(layer: str, df: DataFrame) -> DataFrame:
        tier_expr = "listing_tier" if "listing_tier" in df.columns else "string(NULL)"
        return df.selectExpr(
            f"'{layer}' AS layer",
            "id",
            "price_usd",
            f"{tier_expr} AS listing_tier",
            "ingestion_timestamp",
        )

    with small_file_settings(spark):
        refined = (
            refined_reader(spark).load(lake.refined).withColumnsRenamed(BULK_TO_HISTORY)
        )
    result = select_output_columns("history", lake.history.read()).union(
        select_output_columns("refined", refined)
    )
    if processed_layer(spark, lake.processed).has_data():
        result = result.union(
            select_output_columns("processed", read_processed(spark, lake.processed))
        )
    return result


SHARED_TABLE_INGEST_SQL = f"""
    WITH answers AS (SELECT DISTINCT * FROM asset_responses WHERE status = 200),
    single AS (
        SELECT record ->> 'id', {sql.as_double("(record ->> 'priceUsd')")},
               record ->> 'listingTier', fetched_at
        FROM {sql.explode_records("answers", "body")}),
    paged AS (
        SELECT {_bulk_value_sql("id")}, {sql.as_double(_bulk_value_sql("priceusd"))}, NULL,
               ingestion_timestamp, attempt_no = max(attempt_no) OVER (PARTITION BY run_id) AS kept
        FROM {sql.explode_records(_SUCCESSFUL_PAGES, "body")})
    SELECT 'history' AS layer, id, price_usd, NULL::VARCHAR AS listing_tier, ingestion_timestamp
    FROM asset_history
    UNION ALL SELECT unnest(['history', 'processed']), * FROM single
    UNION ALL SELECT 'history', * EXCLUDE (kept) FROM paged
    UNION ALL SELECT 'refined', * EXCLUDE (kept) FROM paged WHERE kept"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with a rule rejecting empty `tokens`, replay without it, and return all outcomes."""
    lake = Lake.scratch(spark)
    inputs = (
        read_dataset(spark, data_dir, name) for name in ("asset_responses", "raw_files")
    )
    records = envelope.parse_records_with_type_hints(
        "body", envelope.build_string_schema(["tokens"])
    )
    has_empty_tokens = exists(
        records, lambda record: record["outline"]["tokens"] == "{}"
    )
    gates.load_raw_documents(
        gates.union_raw_documents(*inputs), lake, when(has_empty_tokens, "empty_tokens")
    )
    quarantine = lake.quarantine("documents")
    join_keys = [RESPONSE_ID, RAW_PATH]
    replay_candidates = materialize(
        quarantine.read().select(*join_keys, lit("replayed").alias("outcome"))
    )
    gates.replay_quarantined_documents(lake)

    loaded = null_safe_join(
        lake.history.read(), replay_candidates, join_keys, "left"
    ).fillna({"outcome": "loaded"})
    quarantined = quarantine.read().select(
        *join_keys, "ingestion_timestamp", lit("quarantined").alias("outcome")
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True).select(
        col(RESPONSE_ID).alias("response_id"),
        col(RAW_PATH).alias("file_path"),
        col(RECORD_NO).alias("record_no"),
        "outcome",
        "id",
        "price_usd",
        "ingestion_timestamp",
    )


REPLAY_QUARANTINE_SQL = f"""
    WITH arrivals AS (
        SELECT DISTINCT response_id, NULL AS file_path, fetched_at AS ingestion_timestamp,
               if(status = 200, body, NULL) AS body
        FROM asset_responses
        UNION ALL SELECT NULL, file_path, modified_at, file_text FROM raw_files)
    SELECT response_id, file_path, record_no,
           if(bool_or((record -> 'tokens')::VARCHAR = '{{}}')
              OVER (PARTITION BY response_id, file_path), 'replayed', 'loaded') AS outcome,
           record ->> 'id' AS id, {sql.as_double("(record ->> 'priceUsd')")} AS price_usd,
           ingestion_timestamp
    FROM {sql.explode_records("arrivals", "body")}
    UNION ALL BY NAME
    SELECT * EXCLUDE (body), 'quarantined' AS outcome
    FROM arrivals WHERE {sql.record_list("body")} IS NULL"""
