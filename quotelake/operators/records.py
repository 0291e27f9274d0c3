"""Parse JSON documents into typed rows, one per record.

A *documents* DataFrame holds the JSON text in `document`; its other columns are passed through to
every record. Unparseable documents produce no rows. A job that needs the records several times
parses them once with `with_records`, which stores them in the `records` column.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    explode,
    get,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    nullif,
    posexplode,
    reverse,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from quotelake.functions import envelope
from quotelake.functions.common import with_pushdown_barrier
from quotelake.functions.numbers import to_bigint, to_double
from quotelake.functions.text import (
    base_name,
    lower_case,
    raw_file_name,
    requested_id,
    snake_case,
)
from quotelake.schemas import BULK_TO_HISTORY, HISTORY_COLUMNS, MEASURES, RECORD_KEYS

# Per-chain token addresses are asset metadata rather than market data, and are never loaded.
DROPPED_KEYS = ("tokens",)


def responses_to_documents(
    responses_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Convert per-asset responses to documents with lineage. Only HTTP 200 yields a `document`."""
    return responses_df.select(
        "asset_id_param",
        raw_file_name("asset_id_param", "fetched_at").alias("source_file"),
        col("fetched_at").alias("ingestion_timestamp"),
        *passthrough_cols,
        envelope.successful_response_body().alias("document"),
    )


def files_to_documents(raw_files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert raw files to documents, deriving lineage from their paths and modification times."""
    return raw_files_df.select(
        requested_id("file_path").alias("asset_id_param"),
        base_name("file_path").alias("source_file"),
        col("modified_at").alias("ingestion_timestamp"),
        *passthrough_cols,
        col("file_text").alias("document"),
    )


def with_records(df: DataFrame, json_text: Column, failure_reason: Column) -> DataFrame:
    """Parse `json_text` into a `records` column, and set `reason` where `records` is null."""
    parsed_df = df.withColumn(
        "records", with_pushdown_barrier(envelope.parse_records_lossless(json_text))
    )
    return parsed_df.withColumn("reason", when(isnull("records"), failure_reason))


def parse_raw_files(raw_files_df: DataFrame) -> DataFrame:
    """Replace file text with `records` and `reason`, keeping lineage, path and modified time."""
    documents_df = files_to_documents(raw_files_df, "file_path", "modified_at")
    failure_reason = envelope.unreadable_reason("document")
    return with_records(documents_df, col("document"), failure_reason).drop("document")


def unnest_as_maps(documents_df: DataFrame) -> DataFrame:
    """Like `unnest_records`, but each `record` is a map of all its keys to their exact text."""
    if "records" in documents_df.columns:
        return _explode_records(documents_df, col("records")).drop("records")
    return _explode_records(documents_df, envelope.parse_records_lossless("document"))


def unnest_records(documents_df: DataFrame, record_type: DataType) -> DataFrame:
    """Return one row per `record`, with its zero-based index in the document as `record_no`."""
    return _explode_records(
        documents_df, envelope.parse_records("document", record_type)
    )


def unnest_with_type_hints(documents_df: DataFrame, record_type: DataType) -> DataFrame:
    """Like `unnest_records`, but each `record` holds its `text` and an `outline` of JSON types."""
    return _explode_records(
        documents_df, envelope.parse_records_with_type_hints("document", record_type)
    )


def _explode_records(documents_df: DataFrame, records: Column) -> DataFrame:
    indexed_records = posexplode(records).alias("record_no", "record")
    return documents_df.select("*", indexed_records).drop("document")


def coerce(text: Column, column: str) -> Column:
    """Cast `text` to the type of the given history column, returning null if the cast fails."""
    if column == "rank":
        return to_bigint(text)
    return to_double(text) if column in MEASURES else text


def extract_typed_records(documents_df: DataFrame) -> DataFrame:
    """Extract per-asset records using the declared schema, along with their `record_no`."""
    return project_typed_columns(unnest_as_maps(documents_df), RECORD_KEYS)


def project_typed_columns(
    records_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Replace the `record` map with the given typed `columns`, matching key names exactly."""
    df = records_df.withColumn(
        "record", map_from_entries(envelope.deduplicate_map_entries(col("record")))
    )
    passthrough_cols = df.drop("record").columns
    untyped_df = df.select(
        *(df["record"][key].alias(name) for key, name in columns.items()),
        *passthrough_cols,
    )
    return untyped_df.withColumns(
        {name: coerce(col(name), name) for name in ("rank", *MEASURES)}
    )


def extract_conformed_records(documents_df: DataFrame) -> DataFrame:
    """Extract records for the bulk load, ignoring case and padding when matching keys.

    Empty strings become null. If two keys of a record map to the same column, the later one takes
    precedence. Unmapped keys are dropped.
    """
    records_df = unnest_as_maps(documents_df)
    passthrough_cols = records_df.drop("record").columns
    records_df = records_df.withColumns(
        {
            "_names": reverse(transform(map_keys("record"), lower_case)),
            "_texts": reverse(map_values("record")),
        }
    )
    string_cols = (
        nullif(get("_texts", array_position("_names", name).cast("int") - 1), lit(""))
        for name in BULK_TO_HISTORY
    )
    untyped_df = records_df.select(*string_cols, *passthrough_cols).toDF(
        *BULK_TO_HISTORY, *passthrough_cols
    )
    return untyped_df.withColumns(
        {name: coerce(col(name), column) for name, column in BULK_TO_HISTORY.items()}
    )


def get_distinct_record_keys(documents_df: DataFrame) -> DataFrame:
    """Return the distinct top-level keys of the records as `field_name`."""
    keys = explode(map_keys("record")).alias("field_name")
    return (
        unnest_records(documents_df.select("document"), envelope.STRING_MAP_TYPE)
        .select(keys)
        .distinct()
    )


def map_new_keys_to_columns(
    documents_df: DataFrame, existing_mapping: Mapping[str, str]
) -> DataFrame:
    """Return `field_name`, `snake_name` and `accepted` for each key not in `existing_mapping`.

    A key is rejected if its snake_case name is empty or already in use. If several new keys map to
    the same name, the most frequent is accepted, with ties broken by earliest ingestion time. If
    they are still tied, all are rejected.
    """
    reserved_names = ("", *HISTORY_COLUMNS, *DROPPED_KEYS, *existing_mapping.values())
    priority_window = Window.partitionBy("snake_name").orderBy(
        desc("uses"), "first_seen"
    )
    is_unique_best = count("*").over(priority_window) == 1
    return (
        unnest_as_maps(documents_df)
        .select("ingestion_timestamp", explode(map_keys("record")).alias("field_name"))
        .filter(~col("field_name").isin(*existing_mapping, *DROPPED_KEYS))
        .groupBy("field_name")
        .agg(count("*").alias("uses"), F.min("ingestion_timestamp").alias("first_seen"))
        .withColumn("snake_name", snake_case("field_name"))
        .withColumn(
            "accepted", is_unique_best & ~col("snake_name").isin(*reserved_names)
        )
    )


def extract_nested_fields(documents_df: DataFrame) -> DataFrame:
    """Flatten each record's nested objects into one row per value, with its dotted `field_path`."""
    return (
        unnest_with_type_hints(documents_df, envelope.STRING_MAP_TYPE)
        .withColumn("leaf", explode(envelope.flatten_nested_values(col("record"))))
        .select(
            *documents_df.drop("document").columns,
            "record_no",
            try_element_at("record.text", lit("id")).alias("id"),
            col("leaf.path").alias("field_path"),
            col("leaf.text").alias("field_value"),
        )
    )
