"""Maintenance jobs for the history table. Each is idempotent and safe to rerun after a crash."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
)

from quotelake.functions import envelope
from quotelake.functions.times import utc_date
from quotelake.lake import Lake
from quotelake.operators.joins import null_safe_join, not_yet_stored
from quotelake.operators.records import files_to_documents, responses_to_documents
from quotelake.operators.snapshots import (
    RECENCY_ORDER,
    top_row_per_key,
    with_ingestion_metadata,
    replace_nan_with_null,
)
from quotelake.plans.transform import open_records
from quotelake.schemas import (
    BULK_TO_HISTORY,
    HISTORY_SCHEMA,
    LINEAGE_COLUMNS,
    MEASURES,
    PROCESSED_COLUMNS,
    RECORD_NO,
)
from quotelake.session import cached, materialized
from quotelake.sinks.tables import Table
from quotelake.sources.service import deduplicate_responses

SNAPSHOT_KEY = ("id", "ingestion_timestamp", "source_file")
FULL_DETAIL_DAYS = 30


def _deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Convert a processed batch to history rows, keeping the highest-sorting row per snapshot key."""
    value_columns = [name for name in PROCESSED_COLUMNS if name not in SNAPSHOT_KEY]
    deduplicated = top_row_per_key(
        batch.select(*PROCESSED_COLUMNS), SNAPSHOT_KEY, value_columns
    )
    return with_ingestion_metadata(deduplicated)


def insert_new_snapshots(batch: DataFrame, history: Table) -> None:
    """Append the snapshots of a processed batch that are not already in `history`."""
    with materialized(_deduplicate_batch(batch)) as incoming:
        existing = history.prepare(incoming.schema).filter(history.on_days_of(incoming))
        history.append(not_yet_stored(incoming, existing, SNAPSHOT_KEY))


def apply_corrections(batch: DataFrame, history: Table) -> None:
    """Upsert a processed batch: each snapshot replaces all existing rows with the same key."""
    with materialized(_deduplicate_batch(batch)) as corrections:
        history.replace_rows(
            corrections, SNAPSHOT_KEY, near=history.on_days_of(corrections)
        )


def backfill(raw_files: DataFrame, lake: Lake) -> None:
    """Reprocess raw files and replace the history rows previously loaded from them.

    If several readable files share a base name, the most recently modified one is used.
    """
    readable = files_to_documents(
        raw_files.filter(envelope.is_readable("file_text")), "file_path"
    )
    latest = top_row_per_key(
        readable, ["source_file"], ["ingestion_timestamp", "file_path"]
    )
    _replace_by_source_file(latest, lake)


def replay_archive(archive: DataFrame, lake: Lake) -> None:
    """Rebuild the history rows from archived per-asset responses without calling the API."""
    responses = deduplicate_responses(archive).withColumn("status", lit(200))
    _replace_by_source_file(responses_to_documents(responses), lake)


def _replace_by_source_file(documents: DataFrame, lake: Lake) -> None:
    """Replace rows by `source_file`, loading unknown fields as on first ingest to avoid data loss."""
    parsed = documents.select(
        *LINEAGE_COLUMNS, envelope.parse_records_lossless("document").alias("records")
    )
    with cached(parsed):
        records = with_ingestion_metadata(open_records(parsed, lake).drop(RECORD_NO))
        lake.history.replace_rows(records, ["source_file"])


def merge_bulk_history(bulk_history: DataFrame, history: Table) -> None:
    """Append bulk rows whose id and timestamp are not in `history`, renaming columns to match."""
    join_keys = ["id", "ingestion_timestamp"]
    bulk = bulk_history.withColumnsRenamed(BULK_TO_HISTORY)
    existing = history.prepare(HISTORY_SCHEMA).filter(history.on_days_of(bulk))
    with materialized(
        not_yet_stored(bulk.select(*join_keys).distinct(), existing, join_keys)
    ) as new_keys:
        history.append(null_safe_join(bulk, new_keys, join_keys, "left_semi"))


def _clean_history(history: DataFrame) -> DataFrame:
    """Repair `ingestion_date`, replace NaN with null and drop duplicate rows."""
    # Adding zero normalizes -0.0 to 0.0 and leaves other values unchanged.
    normalized_measures = {name: col(name) + 0.0 for name in MEASURES}
    return (
        replace_nan_with_null(_repair_ingestion_date(history))
        .withColumns(normalized_measures)
        .distinct()
    )


def _repair_ingestion_date(history: DataFrame) -> DataFrame:
    return history.withColumn("ingestion_date", coalesce(utc_date(), "ingestion_date"))


def compact_into(history: DataFrame, target: Table) -> None:
    """Overwrite `target` with the compacted `history`, clustering each asset in adjacent files."""
    replace(target, by_range=True).replace_all(_clean_history(history))


def compact(history: Table, since: date | None = None) -> None:
    """Compact the table in place into a small number of sorted files per day.

    With `since`, only partitions from that date onward are rewritten, plus those their
    mispartitioned rows belong in. The old files are retained until the new ones are complete.
    """
    existing = history.prepare(HISTORY_SCHEMA)
    if since is None:
        compact_into(existing, history)
        return
    partitions = set()
    pending = history.partitions_of(existing.filter(col("ingestion_date") >= since))
    while pending:
        partitions |= pending
        pending = (
            history.partitions_of(
                _repair_ingestion_date(existing.filter(history.within(pending)))
            )
            - partitions
        )
    cleaned = _clean_history(existing.filter(history.within(partitions)))
    replace(history, by_range=True).replace_partitions(cleaned, partitions)


def downsample_history(
    history: DataFrame, full_detail_days: int = FULL_DETAIL_DAYS
) -> DataFrame:
    """Downsample old data in `history` to the latest row per asset and day.

    This applies to dates more than `full_detail_days` before the latest date in `history`.
    """
    return _downsample_old_rows(history, _is_old(history, full_detail_days))


def thin(history: Table, full_detail_days: int = FULL_DETAIL_DAYS) -> None:
    """Downsample the table in place, rewriting only partitions that may have rows to remove."""
    existing = history.prepare(HISTORY_SCHEMA)
    is_old = _is_old(existing, full_detail_days)
    multi_row_groups = (
        existing.filter(is_old)
        .groupBy("id", utc_date())
        .agg(
            count("*").alias("rows"),
            collect_set(struct("ingestion_date")).alias("filed"),
        )
        .filter("rows > 1")
    )
    partitions = history.partitions_of(multi_row_groups.select(inline("filed")))
    history.replace_partitions(
        _downsample_old_rows(existing.filter(history.within(partitions)), is_old),
        partitions,
    )


def _is_old(history: DataFrame, full_detail_days: int) -> Column:
    """Build the cutoff filter directly on the timestamp column to allow Parquet predicate pushdown."""
    max_epoch_day = history.agg(F.max(unix_date(utc_date()))).first()[0] or 0
    cutoff = timestamp_seconds(lit((max_epoch_day - full_detail_days) * 86_400))
    return col("ingestion_timestamp").isNotNull() & (
        col("ingestion_timestamp") < cutoff
    )


def _downsample_old_rows(history: DataFrame, is_old: Column) -> DataFrame:
    df = replace_nan_with_null(history)
    old_rows = df.filter(is_old).withColumn("_day", utc_date())
    latest_per_day = top_row_per_key(old_rows, ["id", "_day"], RECENCY_ORDER).drop(
        "_day"
    )
    return df.filter(~is_old).unionByName(latest_per_day)
