"""Gold-layer views, and data quality checks on the views and their source table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics.charts import get_ranked_listing
from quotelake.lake import Lake
from quotelake.operators.snapshots import with_recency_rank
from quotelake.quality import history as checks
from quotelake.queries import sql_parts as sql
from quotelake.schemas import (
    BULK_TO_HISTORY,
    BUSINESS_NAMES,
    HISTORY_SCHEMA,
    PROCESSED_COLUMNS,
    RECORD_COLUMNS,
)
from quotelake.sinks import views
from quotelake.sources.datasets import dataset_path, read_dataset


def _register_dataset(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Lake, str]:
    """Register a dataset as an external table in a scratch lake; return the lake and table name."""
    lake = Lake.scratch(spark)
    spark.catalog.createTable(
        lake.name(name), dataset_path(data_dir, name), source="parquet"
    )
    return lake, lake.name(name)


def _load_history_and_views(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish the views and return the history table, latest view and history view."""
    lake, table = _register_dataset(spark, data_dir, "asset_history")
    lake.publish_views(table)
    return (
        spark.table(table),
        spark.table(lake.latest_view),
        spark.table(lake.history_view),
    )


def _business_columns_sql(
    relation: str, columns: tuple[str, ...] = PROCESSED_COLUMNS
) -> str:
    enriched_sql = f"""SELECT *, {sql.utc_day()} AS reference_date, {sql.status()} AS price_status,
        {sql.band()} AS market_cap_band FROM {relation}"""
    output_cols = (*columns, "reference_date", "price_status", "market_cap_band")
    return f"SELECT {', '.join(f'{c} AS {BUSINESS_NAMES[c]}' for c in output_cols)} FROM ({enriched_sql})"


def latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's newest snapshot under business names, with price direction and size band."""
    lake, table = _register_dataset(spark, data_dir, "asset_history")
    return views.publish_latest_view(spark, table, lake.latest_view)


LATEST_VIEW_SQL = _business_columns_sql(sql.LATEST)


def history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots with business names, reference date, price direction and cap band."""
    lake, table = _register_dataset(spark, data_dir, "asset_history")
    return views.publish_history_view(spark, table, lake.history_view)


HISTORY_VIEW_SQL = _business_columns_sql(sql.HISTORY)


def history_view_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history view of the bulk table."""
    lake, table = _register_dataset(spark, data_dir, "bulk_history")
    return views.publish_history_view(
        spark, table, lake.bulk_history_view, views.BULK_COLUMN_MAPPING
    )


HISTORY_VIEW_BULK_SQL = _business_columns_sql(
    f"""(SELECT {", ".join(f"{bulk_col} AS {history_col}" for bulk_col, history_col in BULK_TO_HISTORY.items())},
                source AS source_file, ingestion_timestamp
         FROM {sql.replace_nan_with_null("bulk_history", sql.BULK_MEASURES)})""",
    tuple(name for name in PROCESSED_COLUMNS if name != "asset_id_param"),
)


def latest_view_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest view of the bulk table."""
    lake, table = _register_dataset(spark, data_dir, "bulk_history")
    return views.publish_latest_view(
        spark, table, lake.bulk_latest_view, views.BULK_COLUMN_MAPPING
    )


LATEST_VIEW_BULK_SQL = f"""
    SELECT DISTINCT ON (cod_id) * FROM ({HISTORY_VIEW_BULK_SQL})
    ORDER BY dt_hr_ingestao DESC NULLS LAST, arquivo_ref DESC NULLS LAST,
             {", ".join(f"{BUSINESS_NAMES[name]} DESC NULLS LAST" for name in RECORD_COLUMNS)}"""


def ranked_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest snapshot, numbered in rank order."""
    return get_ranked_listing(read_dataset(spark, data_dir, "asset_history"))


RANKED_LISTING_SQL = f"""
    SELECT row_number() OVER (ORDER BY rank NULLS FIRST, id NULLS FIRST) AS list_position,
           asset_id_param, symbol, name, rank, price_usd, market_cap_usd, volume_usd24_hr,
           change_percent24_hr, ingestion_timestamp
    FROM {sql.LATEST}"""


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each asset's snapshots from newest to oldest."""
    history = read_dataset(spark, data_dir, "asset_history")
    return with_recency_rank(
        history, ["ingestion_timestamp", "source_file", "rank", "price_usd"]
    )


RECENCY_RANK_SQL = f"""
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) AS recency,
           ingestion_timestamp, source_file, rank, price_usd
    FROM {sql.HISTORY}"""


def latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, assets, null prices and null symbols in the latest view."""
    return checks.latest_view_counts(latest_view(spark, data_dir))


LATEST_COUNTS_SQL = f"""
    SELECT count(*) AS total_linhas, count(id) AS total_ativos,
           count(*) - count(price_usd) AS price_usd_nulo, count(*) - count(symbol) AS symbol_nulo
    FROM {sql.LATEST}"""


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with more than one row in the history table or in the published latest view."""
    history, latest, _ = _load_history_and_views(spark, data_dir)
    return checks.find_duplicate_ids(
        {"history": history, "latest": views.with_history_column_names(latest)}
    )


DUPLICATE_IDS_SQL = f"""
    SELECT checked_in, id, count(*) AS qtd
    FROM (SELECT 'history' AS checked_in, id FROM asset_history
          UNION ALL SELECT 'latest', id FROM {sql.LATEST})
    GROUP BY ALL HAVING qtd > 1"""


def duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (id, ingestion_timestamp) keys, whether the rows are identical or conflict."""
    return checks.find_duplicate_snapshots(
        read_dataset(spark, data_dir, "asset_history")
    )


DUPLICATE_SNAPSHOTS_SQL = f"""
    SELECT id, ingestion_timestamp, count(*) AS qtd, count(DISTINCT snapshot) AS versions
    FROM {sql.HISTORY} snapshot GROUP BY id, ingestion_timestamp HAVING qtd > 1"""


def suspicious_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with invalid numeric values and list the rules they violate."""
    return checks.find_rule_violations(
        read_dataset(spark, data_dir, "asset_history")
    ).select(
        "id",
        "ingestion_timestamp",
        "source_file",
        "rank",
        "price_usd",
        "supply",
        "max_supply",
        "market_cap_usd",
        "volume_usd24_hr",
        "broken_rules",
    )


SUSPICIOUS_VALUES_SQL = f"""
    SELECT id, ingestion_timestamp, source_file, rank, price_usd, supply, max_supply,
           market_cap_usd, volume_usd24_hr,
           concat_ws(',', if(price_usd <= 0, 'price_not_positive', NULL),
                     if(rank < 1, 'rank_below_one', NULL), if(supply < 0, 'negative_supply', NULL),
                     if(market_cap_usd < 0, 'negative_market_cap', NULL),
                     if(volume_usd24_hr < 0, 'negative_volume', NULL),
                     if(supply > max_supply, 'supply_above_max', NULL)) AS broken_rules
    FROM {sql.HISTORY} WHERE {sql.IS_SUSPICIOUS}"""


def validate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per asset that the history view has every row and the latest view only the newest."""
    return checks.reconcile_views(*_load_history_and_views(spark, data_dir))


VALIDATE_VIEWS_SQL = """
    SELECT id, count(*) AS table_rows, count(*) AS history_rows, 1::BIGINT AS latest_rows,
           max(ingestion_timestamp) AS newest_at, max(ingestion_timestamp) AS latest_at,
           true AS is_valid
    FROM asset_history GROUP BY id"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality checks on the history table and its views, returning one row per check."""
    return checks.run_all_checks(*_load_history_and_views(spark, data_dir))


QUALITY_REPORT_SQL = f"""
    WITH results AS (
        SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_assets,
               count(*) - count(id) AS null_id, count(*) - count(symbol) AS null_symbol,
               count(*) - count(price_usd) AS null_price_usd,
               count(*) - count(ingestion_timestamp) AS null_ingestion_timestamp,
               (SELECT count(*) FROM ({DUPLICATE_SNAPSHOTS_SQL})) AS duplicate_snapshots,
               count(*) FILTER {sql.IS_SUSPICIOUS} AS suspicious_rows,
               (SELECT count(*) FROM {sql.LATEST}) AS latest_view_rows,
               count(*) AS history_view_rows
        FROM {sql.HISTORY})
    FROM results UNPIVOT (result FOR check_name IN (COLUMNS(*)))"""


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and null count of each history column."""
    return checks.profile_columns(read_dataset(spark, data_dir, "asset_history"))


HISTORY_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {index} AS column_no,
               '{field.dataType.simpleString()}' AS data_type, count({field.name}) AS non_null,
               count(*) - count({field.name}) AS null_count
        FROM {sql.HISTORY}""" for index, field in enumerate(HISTORY_SCHEMA)
)
