"""Raw and refined layer checks: record keys, schema drift, coercion failures and unloaded files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from quotelake.functions import envelope
from quotelake.functions.common import evaluate_once
from quotelake.functions.refined_csv import parse_file
from quotelake.functions.text import base_name, lower_case, snake_case
from quotelake.operators.joins import with_group_aggregate
from quotelake.operators.records import (
    coerce,
    get_distinct_record_keys,
    extract_typed_records,
    unnest_with_type_hints,
)
from quotelake.schemas import BULK_SCHEMA, MEASURES, RECORD_COLUMNS, RECORD_KEYS
from quotelake.session import materialize

PREVIEW_RECORDS = 5


def preview_raw_records(
    raw_files: DataFrame, limit: int = PREVIEW_RECORDS
) -> DataFrame:
    """Return the first `limit` records, ordered by file path and position in the file."""
    documents = raw_files.select("file_path", col("file_text").alias("document"))
    # Every readable file has at least one record, so the first `limit` files are enough.
    first_documents = (
        documents.filter(envelope.is_readable("document"))
        .orderBy("file_path")
        .limit(limit)
    )
    records = extract_typed_records(first_documents).select(
        "file_path", "record_no", *RECORD_COLUMNS
    )
    return records.orderBy("file_path", "record_no").limit(limit)


def profile_record_keys(raw_files: DataFrame) -> DataFrame:
    """Profile each record key: presence and non-null counts, JSON types, and first and last seen."""
    documents = raw_files.select("modified_at", col("file_text").alias("document"))
    entries = posexplode_outer(envelope.deduplicate_map_entries(col("record.outline")))
    fields = unnest_with_type_hints(documents, envelope.STRING_MAP_TYPE).select(
        "modified_at", entries.alias("field_no", "field")
    )
    json_type = envelope.infer_json_type(col("field.value"))
    # Count each record once, by its first field or by the null row emitted if it has no fields.
    type_stats = fields.groupBy(
        col("field.key").alias("field_name"), json_type.alias("kind")
    ).agg(
        count("*").alias("fields"),
        count_if(coalesce("field_no", lit(0)) == 0).alias("records"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
    type_stats = materialize(type_stats)
    total_records = type_stats.agg(F.sum("records")).scalar()
    return (
        type_stats.filter(isnotnull("field_name"))
        .groupBy("field_name")
        .agg(
            F.sum("fields").alias("present"),
            F.sum(when(isnotnull("kind"), col("fields")).otherwise(0)).alias(
                "non_null"
            ),
            array_join(sort_array(collect_set("kind")), ",").alias("json_types"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "field_name",
            "present",
            (total_records - col("present")).alias("absent"),
            "non_null",
            "json_types",
            "first_seen",
            "last_seen",
        )
    )


def column_names(responses: DataFrame) -> DataFrame:
    """Map each record key to its snake_case and lowercase column names, and flag collisions."""
    keys = get_distinct_record_keys(
        responses.select(envelope.successful_response_body().alias("document"))
    )
    names = materialize(
        keys.withColumns(
            {
                "snake_name": snake_case("field_name"),
                "lower_name": lower_case("field_name"),
            }
        )
    )
    for style in ("snake", "lower"):
        with_counts = with_group_aggregate(
            names, [f"{style}_name"], "keys", F.sum, lit(1), "field_name"
        )
        names = with_counts.withColumn(f"{style}_clash", col("keys") > 1).drop("keys")
    return names


def find_coercion_failures(responses: DataFrame) -> DataFrame:
    """Return the string values that were coerced to null in each numeric field."""
    numeric_fields = {
        key: name for key, name in RECORD_KEYS.items() if name in ("rank", *MEASURES)
    }
    documents = responses.select(
        "response_id",
        "fetched_at",
        envelope.successful_response_body().alias("document"),
    )

    def detect_failure(key: str) -> Column:
        raw_text = col("record.text")[key]
        type_hint = col("record.outline")[key]
        coercion_failed = (envelope.infer_json_type(type_hint) == "string") & coerce(
            raw_text, numeric_fields[key]
        ).isNull()
        return when(
            coercion_failed,
            struct(lit(key).alias("field_name"), raw_text.alias("raw_text")),
        )

    failures = inline(array_compact(array(*map(detect_failure, numeric_fields))))
    return (
        unnest_with_type_hints(documents, envelope.build_string_schema(numeric_fields))
        .select("response_id", "record_no", "fetched_at", failures)
        .distinct()
        .groupBy("field_name", "raw_text")
        .agg(
            count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def validate_refined_files(refined_files: DataFrame) -> DataFrame:
    """Return each CSV file's typed `rows`, record count and counts of errors that would fail a load."""
    counts = evaluate_once(
        parse_file("file_text", BULK_SCHEMA),
        lambda records: struct(
            records["row"].alias("rows"),
            size(records).cast("bigint").alias("records"),
            *(
                size(array_remove(records[error_type], False))
                .cast("bigint")
                .alias(error_type)
                for error_type in ("misshapen", "mistyped")
            ),
        ),
    )
    audit = refined_files.select("file_path", "modified_at", inline(array(counts)))
    return audit.withColumn("loadable", col("misshapen") + col("mistyped") == 0)


def get_file_load_status(raw_files: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile raw record counts with history row counts for each source file name."""
    raw_counts = raw_files.groupBy(base_name("file_path").alias("source_file")).agg(
        count("*").alias("files"),
        F.sum(envelope.record_count("file_text")).alias("raw_records"),
    )
    history_counts = history.groupBy("source_file").agg(
        count("*").alias("history_rows")
    )
    expected = col("raw_records")
    actual = col("history_rows")
    load_state = (
        when(actual > expected, "surplus")
        .when(expected == 0, "unreadable")
        .when(actual == 0, "not_loaded")
        .when(actual < expected, "incomplete")
        .otherwise("loaded")
    )
    joined = raw_counts.join(history_counts, "source_file", "left").fillna(
        {"history_rows": 0}
    )
    return joined.withColumn("load_state", load_state)
