"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.schemas import HISTORY_SCHEMA

TABLES = (
    "asset_history",
    "bulk_history",
    "processed_batch",
    "ingest_runs",
    "asset_responses",
    "bulk_responses",
    "raw_files",
    "refined_files",
)

FILES_SCHEMA = "file_path string, file_text string, modified_at timestamp"
RESPONSE_FIELDS_SCHEMA = (
    "url string, status int, body string, error string, fetched_at timestamp"
)
RESPONSES_SCHEMA = f"response_id bigint, run_id bigint, asset_id_param string, {RESPONSE_FIELDS_SCHEMA}"
PAGES_SCHEMA = f"response_id bigint, run_id bigint, attempt_no int, page_no int, {RESPONSE_FIELDS_SCHEMA}"


def at(iso_string):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def make_response_body(*records):
    """Build a JSON API response body containing the given records."""
    return json.dumps({"timestamp": 1, "data": records})


def make_snapshot(asset, time, **values):
    """Build a history row. Omitted columns become null."""
    timestamp = at(time) if isinstance(time, str) else time
    ingestion_date = timestamp.date() if timestamp else None
    return {
        "id": asset,
        "ingestion_timestamp": timestamp,
        "ingestion_date": ingestion_date,
        **values,
    }


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts and a Spark schema. Omitted columns become null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark, rows, schema):
    """Build a DataFrame from dicts. Omitted columns become null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def history(spark, rows):
    """Build a history DataFrame from `make_snapshot` rows."""
    return make_df(spark, rows, HISTORY_SCHEMA)


def values(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, with zoned timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def local_path(location):
    """Resolve a local path or `file:` URI to an absolute path."""
    return Path(str(location).removeprefix("file:")).resolve()


def list_data_files(location):
    """Recursively find the data files under a location."""
    return set(local_path(location).rglob("part-*"))


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _kind(arrow_type):
    if pa.types.is_timestamp(arrow_type):
        return "instant" if arrow_type.tz else "wall clock"
    return str(arrow_type).removeprefix("large_")


def _to_sorted_tuples(table):
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if _kind(column.type) == "instant"
            else column
        )
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
    )


def _sort_key(row):
    """Sort nulls first and NaN last. Round floats so floating-point error does not reorder rows."""

    def get_value_key(value):
        if value is None:
            return 0, 0
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.12g}"))
        return 1, value

    return tuple(map(get_value_key, row))


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
