"""Data quality gates that load valid records and quarantine rejected ones in full."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from quotelake.functions.envelope import successful_response_body, reject_reason
from quotelake.functions.labels import is_suspicious
from quotelake.lake import Lake
from quotelake.operators.joins import not_yet_stored, salted_join
from quotelake.operators.records import (
    files_to_documents,
    responses_to_documents,
    with_records,
)
from quotelake.operators.snapshots import (
    FINGERPRINT_COLUMNS,
    top_row_per_key,
    with_fingerprint,
    with_ingestion_metadata,
    replace_nan_with_null,
)
from quotelake.plans.quarantine import set_aside
from quotelake.plans.transform import open_records
from quotelake.quality.history import CRITICAL_COLUMNS
from quotelake.schemas import (
    BATCH_ID,
    LINEAGE_COLUMNS,
    MEASURES,
    RAW_PATH,
    RECORD_NO,
    RESPONSE_ID,
)
from quotelake.session import cached, materialized
from quotelake.sources.service import deduplicate_responses

_SNAPSHOT_KEY = ["id", "ingestion_timestamp"]
_ORIGIN_COLUMNS = (RESPONSE_ID, RAW_PATH)


def validate_and_load(batch: DataFrame, lake: Lake) -> None:
    """Append the valid, new snapshots of a processed batch and publish the views.

    Rejected rows go to the `snapshots` quarantine as `missing_value`, `suspicious`,
    `already_loaded` or `duplicate`. Both tables record the batch's digest as BATCH_ID, which makes
    the load idempotent: a rerun classifies rows the same way and appends nothing.
    """
    # Adding zero normalizes -0.0 to 0.0 and leaves other values unchanged.
    normalized = with_fingerprint(
        replace_nan_with_null(batch).withColumns({m: col(m) + 0.0 for m in MEASURES})
    )
    digest = str(
        normalized.agg(F.sum(col(FINGERPRINT_COLUMNS[0]).cast("decimal(38)"))).first()[
            0
        ]
    )
    has_missing_value = array_contains(array(*map(isnull, CRITICAL_COLUMNS)), True)
    failure_reason = when(has_missing_value, "missing_value").when(
        is_suspicious(), "suspicious"
    )
    incoming = with_ingestion_metadata(normalized).withColumn(BATCH_ID, lit(digest))
    valid_rows = incoming.filter(failure_reason.isNull())
    without_fingerprint = incoming.drop(*FINGERPRINT_COLUMNS)

    existing = lake.history.prepare(without_fingerprint.schema).filter(
        lake.history.on_days_of(without_fingerprint)
    )
    other_batches = existing.filter(~col(BATCH_ID).eqNullSafe(digest))
    new_keys = not_yet_stored(
        valid_rows.select(*_SNAPSHOT_KEY).distinct(), other_batches, _SNAPSHOT_KEY
    )
    flagged = salted_join(
        valid_rows,
        new_keys.withColumn("_new", lit(True)),
        _SNAPSHOT_KEY,
        "left",
        FINGERPRINT_COLUMNS[0],
    )
    with materialized(flagged) as flagged:
        new_rows, already_loaded = (
            flagged.filter(predicate("_new")).drop("_new")
            for predicate in (isnotnull, isnull)
        )
        accepted = top_row_per_key(
            new_rows, _SNAPSHOT_KEY, ["source_file", *batch.columns]
        )
        rejected = (
            incoming.filter(failure_reason.isNotNull())
            .withColumn("reason", failure_reason)
            .unionByName(already_loaded.withColumn("reason", lit("already_loaded")))
            .unionByName(
                new_rows.exceptAll(accepted).withColumn("reason", lit("duplicate"))
            )
        )
        quarantine = lake.quarantine("snapshots")
        set_aside(
            rejected, quarantine, "ingestion_timestamp", BATCH_ID, *FINGERPRINT_COLUMNS
        )
        lake.history.append_missing(accepted.drop(*FINGERPRINT_COLUMNS), _SNAPSHOT_KEY)
    lake.publish_views()


def union_raw_documents(responses: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Union API responses and raw files as lineage, `status` and `body`. Files get status 200."""
    response_docs = responses_to_documents(
        deduplicate_responses(responses), "response_id", "status", "body"
    )
    file_docs = files_to_documents(raw_files, "file_path").withColumn(
        "status", lit(200)
    )
    combined = response_docs.drop("document").unionByName(
        file_docs.withColumnRenamed("document", "body"), allowMissingColumns=True
    )
    return combined.withColumnsRenamed(
        {"response_id": RESPONSE_ID, "file_path": RAW_PATH}
    )


def load_raw_documents(
    documents: DataFrame, lake: Lake, rule: Column | None = None
) -> None:
    """Idempotently append records from `union_raw_documents` and quarantine rejected documents.

    A document is rejected if it has no records or if `rule` yields a non-null reason.
    """
    with cached(_validate_documents(documents, rule)) as validated:
        rejected = validated.filter(isnotnull("reason")).drop("records")
        set_aside(
            rejected,
            lake.quarantine("documents"),
            "ingestion_timestamp",
            *_ORIGIN_COLUMNS
        )
        _append_new_records(validated.filter(isnull("reason")), lake)


def replay_quarantined_documents(lake: Lake, rule: Column | None = None) -> None:
    """Load quarantined documents that now pass validation, removing them only after the load."""
    quarantine = lake.quarantine("documents")
    with cached(
        _validate_documents(quarantine.prepare(quarantine.read().schema), rule)
    ) as validated:
        accepted = validated.filter(isnull("reason"))
        _append_new_records(accepted, lake)
        partitions = quarantine.partitions_of(accepted)
        still_rejected = validated.filter(
            isnotnull("reason") & quarantine.within(partitions)
        )
        quarantine.replace_partitions(still_rejected.drop("records"), partitions)


def _validate_documents(documents: DataFrame, rule: Column | None) -> DataFrame:
    parsed = with_records(documents, successful_response_body(), reject_reason())
    return (
        parsed
        if rule is None
        else parsed.withColumn("reason", coalesce("reason", rule))
    )


def _append_new_records(accepted: DataFrame, lake: Lake) -> None:
    records = open_records(
        accepted.select(*LINEAGE_COLUMNS, *_ORIGIN_COLUMNS, "records"), lake
    )
    lake.history.append_missing(
        with_ingestion_metadata(records), [*_ORIGIN_COLUMNS, RECORD_NO]
    )
