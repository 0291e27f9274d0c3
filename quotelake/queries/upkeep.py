"""Table maintenance queries: merges, upserts, compaction and derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from quotelake.lake import Lake
from quotelake.plans import derived_tables, gates, maintenance
from quotelake.queries import sql_parts as sql
from quotelake.schemas import (
    BATCH_ID,
    BULK_TO_HISTORY,
    HISTORY_COLUMNS,
    PROCESSED_COLUMNS,
)
from quotelake.sinks.tables import Table
from quotelake.sources.datasets import read_dataset

_GREATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in PROCESSED_COLUMNS)

_BATCH_ROWS = f"""(
    SELECT {", ".join(PROCESSED_COLUMNS)}, {sql.INGESTION_METADATA} FROM processed_batch
    QUALIFY row_number() OVER (
        PARTITION BY id, ingestion_timestamp, source_file ORDER BY {_GREATEST_FIRST}) = 1)"""

_SAME_SNAPSHOT = " AND ".join(
    f"batch.{name} IS NOT DISTINCT FROM asset_history.{name}"
    for name in maintenance.SNAPSHOT_KEY
)


def _create_scratch_history(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch history table seeded with the history in `data_dir`."""
    table = Lake.scratch(spark).history
    table.append(read_dataset(spark, data_dir, "asset_history"))
    return table


def merge_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's snapshots that are missing from the history and return the result."""
    table = _create_scratch_history(spark, data_dir)
    maintenance.insert_new_snapshots(
        read_dataset(spark, data_dir, "processed_batch"), table
    )
    return table.read().select(*HISTORY_COLUMNS)


MERGE_NEW_SNAPSHOTS_SQL = f"""
    FROM asset_history
    UNION ALL FROM {_BATCH_ROWS} batch ANTI JOIN asset_history ON {_SAME_SNAPSHOT}"""


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of new and corrected snapshots into the history and return the result."""
    table = _create_scratch_history(spark, data_dir)
    maintenance.apply_corrections(
        read_dataset(spark, data_dir, "processed_batch"), table
    )
    return table.read().select(*HISTORY_COLUMNS)


UPSERT_CORRECTIONS_SQL = f"""
    FROM asset_history ANTI JOIN {_BATCH_ROWS} batch ON {_SAME_SNAPSHOT}
    UNION ALL FROM {_BATCH_ROWS}"""


def backfill_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the raw layer, replace the history rows derived from it and return the result."""
    lake = Lake.scratch(spark)
    lake.history.append(read_dataset(spark, data_dir, "asset_history"))
    maintenance.backfill(read_dataset(spark, data_dir, "raw_files"), lake)
    return lake.history.read().select(*HISTORY_COLUMNS)


BACKFILL_FROM_RAW_SQL = f"""
    WITH reprocessed AS (
        SELECT {sql.TYPED_RECORD}, {sql.FILE_LINEAGE}, {sql.INGESTION_METADATA}
        FROM {sql.RAW_RECORDS}
        QUALIFY rank() OVER (PARTITION BY source_file
                             ORDER BY modified_at DESC, file_path DESC) = 1)
    FROM asset_history ANTI JOIN reprocessed USING (source_file) UNION ALL FROM reprocessed"""


def unify_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bulk history into the canonical history, publish views and return the result."""
    lake = Lake.scratch(spark)
    lake.history.append(read_dataset(spark, data_dir, "asset_history"))
    maintenance.merge_bulk_history(
        read_dataset(spark, data_dir, "bulk_history"), lake.history
    )
    lake.publish_views()
    return lake.history.read().select(*HISTORY_COLUMNS)


UNIFY_HISTORIES_SQL = f"""
    FROM asset_history UNION ALL BY NAME
    SELECT {", ".join(f"{bulk_name} AS {name}" for bulk_name, name in BULK_TO_HISTORY.items())},
           ingestion_timestamp, source, ingestion_date
    FROM bulk_history bulk ANTI JOIN asset_history known
      ON bulk.id IS NOT DISTINCT FROM known.id
     AND bulk.ingestion_timestamp IS NOT DISTINCT FROM known.ingestion_timestamp"""


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after deduplicating it, repairing dates and clustering by asset."""
    table = Lake.scratch(spark).history
    maintenance.compact_into(read_dataset(spark, data_dir, "asset_history"), table)
    return table.read().select(*HISTORY_COLUMNS)


COMPACT_HISTORY_SQL = f"""
    SELECT DISTINCT * REPLACE (coalesce({sql.utc_day()}, ingestion_date) AS ingestion_date)
    FROM {sql.HISTORY}"""


def thin_old_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with all but its last 30 days downsampled to one row per asset and day."""
    table = Lake.scratch(spark).history
    table.replace_all(
        maintenance.downsample_history(read_dataset(spark, data_dir, "asset_history"))
    )
    return table.read().select(*HISTORY_COLUMNS)


THIN_OLD_HISTORY_SQL = f"""
    SELECT * FROM {sql.HISTORY}
    QUALIFY ingestion_timestamp IS NULL OR max({sql.utc_day()}) OVER () - {sql.utc_day()} <= 30
         OR row_number() OVER (PARTITION BY id, {sql.utc_day()} ORDER BY {sql.NEWEST_FIRST}) = 1"""


def upsert_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-per-asset table from history, then incrementally upsert a batch."""
    lake = Lake.scratch(spark)
    derived_tables.upsert_latest(read_dataset(spark, data_dir, "asset_history"), lake)
    table = derived_tables.upsert_latest(
        read_dataset(spark, data_dir, "processed_batch"), lake
    )
    return table.read().select(*PROCESSED_COLUMNS, "last_action")


UPSERT_LATEST_TABLE_SQL = f"""
    WITH offered AS (
        SELECT {", ".join(PROCESSED_COLUMNS)}, true AS stored FROM {sql.HISTORY}
        UNION ALL
        SELECT {", ".join(PROCESSED_COLUMNS)}, false FROM {sql.replace_nan_with_null("processed_batch")})
    SELECT * EXCLUDE (stored),
           CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY id) THEN 'updated'
                ELSE 'inserted' END AS last_action
    FROM offered
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST,
                               stored DESC, source_file DESC NULLS LAST, {_GREATEST_FIRST}) = 1"""


def refresh_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily closes table from history, then refresh it with a late-arriving batch."""
    lake = Lake.scratch(spark)
    history = read_dataset(spark, data_dir, "asset_history")
    batch = read_dataset(spark, data_dir, "processed_batch")
    derived_tables.build_daily_closes(history, lake)
    closes = derived_tables.refresh_closes(batch, history, lake).read()
    return closes.select(
        "id", "reference_date", "close_at", "close_usd", "snapshots", "refreshed"
    )


REFRESH_DAILY_CLOSES_SQL = f"""
    SELECT id, {sql.utc_day()} AS reference_date, max(ingestion_timestamp) AS close_at,
           last(price_usd ORDER BY ingestion_timestamp, price_usd) AS close_usd,
           count(DISTINCT ingestion_timestamp) AS snapshots, bool_or(in_batch) AS refreshed
    FROM (SELECT *, false AS in_batch FROM {sql.PRICE_POINTS}
          UNION ALL SELECT *, true FROM {sql.get_price_points("processed_batch")})
    GROUP BY ALL"""


def asset_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension tracking each asset's symbol, name and explorer link."""
    history = read_dataset(spark, data_dir, "asset_history")
    return (
        derived_tables.build_asset_dimension(history, Lake.scratch(spark))
        .read()
        .drop("bucket")
    )


ASSET_ATTRIBUTE_VERSIONS_SQL = f"""
    WITH points AS (
        SELECT id, ingestion_timestamp, symbol, name, explorer FROM asset_history
        WHERE {sql.KEYS_NOT_NULL} AND symbol IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, ingestion_timestamp
                                   ORDER BY symbol DESC, name DESC, explorer DESC NULLS LAST) = 1),
    changes AS (
        SELECT * FROM points WINDOW series AS (PARTITION BY id ORDER BY ingestion_timestamp)
        QUALIFY [symbol, name, explorer] IS DISTINCT FROM lag([symbol, name, explorer]) OVER series)
    SELECT id, (row_number() OVER series)::INT AS version_no, symbol, name, explorer,
           ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER series AS valid_to
    FROM changes WINDOW series AS (PARTITION BY id ORDER BY ingestion_timestamp)"""


_CHECKED_COLUMNS = (
    *maintenance.SNAPSHOT_KEY,
    "rank",
    "symbol",
    "price_usd",
    "supply",
    "max_supply",
    "market_cap_usd",
    "volume_usd24_hr",
)


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load a batch, labeling each row `published` or with its quarantine reason."""
    lake = Lake.scratch(spark)
    lake.history.append(read_dataset(spark, data_dir, "asset_history"))
    gates.validate_and_load(read_dataset(spark, data_dir, "processed_batch"), lake)
    published = lake.history.read().filter(isnotnull(BATCH_ID))
    rejected = lake.quarantine("snapshots").read().select(*_CHECKED_COLUMNS, "reason")
    return published.select(*_CHECKED_COLUMNS, lit("published").alias("verdict")).union(
        rejected
    )


QUALITY_GATED_LOAD_SQL = f"""
    WITH checked AS (
        SELECT *, CASE
            WHEN NOT ({sql.KEYS_NOT_NULL}) OR symbol IS NULL OR price_usd IS NULL THEN 'missing_value'
            WHEN {sql.IS_SUSPICIOUS} THEN 'suspicious'
            WHEN EXISTS (FROM asset_history known WHERE known.id = batch.id
                AND known.ingestion_timestamp = batch.ingestion_timestamp) THEN 'already_loaded'
            END AS flaw
        FROM {sql.replace_nan_with_null("processed_batch")} batch)
    SELECT {", ".join(_CHECKED_COLUMNS)}, coalesce(flaw, if(row_number() OVER (
               PARTITION BY id, ingestion_timestamp, flaw
               ORDER BY source_file DESC NULLS LAST, {_GREATEST_FIRST}
           ) = 1, 'published', 'duplicate')) AS verdict
    FROM checked"""
