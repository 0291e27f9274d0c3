"""Streaming queries. Each processes all available input and returns the persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotelake.lake import Lake
from quotelake.queries import sql_parts as sql
from quotelake.schemas import HISTORY_COLUMNS, RECORD_NO, RESPONSE_ID
from quotelake.sources.datasets import read_dataset, stream_dataset
from quotelake.streaming import ingest, monitors, quotes


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into the history table and return the newly ingested rows."""
    lake = Lake.scratch(spark)
    lake.history.append(read_dataset(spark, data_dir, "asset_history"))
    ingest.ingest_raw_files(
        stream_dataset(spark, data_dir, "raw_files"), lake
    ).awaitTermination()
    return ingest.read_ingested_raw_rows(lake).select(*HISTORY_COLUMNS)


INCREMENTAL_INGEST_SQL = (
    f"FROM {sql.RAW_HISTORY_ROWS} ANTI JOIN asset_history USING (source_file)"
)


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the response stream and return the loaded records and quarantined responses."""
    lake = Lake.scratch(spark)
    responses = stream_dataset(spark, data_dir, "asset_responses")
    ingest.ingest_responses(responses, lake).awaitTermination()
    loaded = lake.history.read().select(
        col(RESPONSE_ID).alias("response_id"),
        col(RECORD_NO).alias("record_no"),
        lit("history").alias("destination"),
        "asset_id_param",
        col("ingestion_timestamp").alias("fetched_at"),
        "id",
        "price_usd",
        "market_cap_usd",
    )
    rejects = (
        lake.quarantine("responses").read().withColumn("destination", lit("quarantine"))
    )
    return loaded.unionByName(rejects, allowMissingColumns=True).select(*loaded.columns)


STREAM_RESPONSE_INGEST_SQL = f"""
    WITH answers AS (SELECT DISTINCT * FROM asset_responses)
    SELECT response_id, record_no, 'history' AS destination, asset_id_param, fetched_at,
           id, price_usd, market_cap_usd
    FROM (SELECT *, {sql.TYPED_RECORD} FROM {sql.explode_records("answers", "body")} WHERE status = 200)
    UNION ALL BY NAME
    SELECT response_id, 'quarantine' AS destination, asset_id_param, fetched_at
    FROM answers WHERE NOT {sql.IS_VALID_RESPONSE}"""


def stream_dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of snapshots."""
    lake = Lake.scratch(spark)
    snapshots = stream_dataset(spark, data_dir, "processed_batch")
    ingest.drop_redeliveries(snapshots, lake).awaitTermination()
    return ingest.distinct_snapshots_table(lake).read().select(*snapshots.columns)


STREAM_DEDUPE_SNAPSHOTS_SQL = (
    f"SELECT DISTINCT * FROM {sql.replace_nan_with_null('processed_batch')}"
)


def stream_latest_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote per asset from a stream."""
    lake = Lake.scratch(spark)
    quotes.follow_latest(
        stream_dataset(spark, data_dir, "asset_history"), lake
    ).awaitTermination()
    return quotes.current_quotes_table(lake).read().drop("bucket")


STREAM_LATEST_PER_ASSET_SQL = f"""
    SELECT id, rank, symbol, price_usd, market_cap_usd, change_percent24_hr, ingestion_timestamp,
           {sql.status()} AS price_status, {sql.band()} AS market_cap_band
    FROM {sql.LATEST}"""


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly OHLC candles per asset from a stream, handling late-arriving snapshots."""
    lake = Lake.scratch(spark)
    quotes.follow_candles(
        stream_dataset(spark, data_dir, "asset_history"), lake
    ).awaitTermination()
    return (
        quotes.hourly_candles_table(lake)
        .read()
        .drop("open_at", "close_at", "reference_date")
    )


STREAM_HOURLY_CANDLES_SQL = f"""
    SELECT id, {sql.utc_start("'hour'")} AS hour_start,
           first(price_usd ORDER BY ingestion_timestamp, price_usd) AS open_usd,
           max(price_usd) AS high_usd, min(price_usd) AS low_usd,
           last(price_usd ORDER BY ingestion_timestamp, price_usd) AS close_usd
    FROM {sql.select_valid_measures("asset_history", "price_usd")} GROUP BY ALL"""


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track price status changes per asset from a stream, handling late-arriving snapshots."""
    lake = Lake.scratch(spark)
    snapshots = stream_dataset(spark, data_dir, "asset_history")
    quotes.follow_statuses(snapshots, lake).awaitTermination()
    return quotes.status_changes_table(lake).read().drop("reference_date")


STREAM_STATUS_CHANGES_SQL = f"""
    WITH points AS (
        SELECT id, ingestion_timestamp, {sql.status("max(change_percent24_hr)")} AS status
        FROM {sql.HISTORY} WHERE {sql.KEYS_NOT_NULL} GROUP BY ALL)
    SELECT id, ingestion_timestamp, lag(ingestion_timestamp) OVER series AS previous_at,
           lag(status) OVER series AS from_status, status AS to_status
    FROM points WINDOW series AS (PARTITION BY id ORDER BY ingestion_timestamp)
    QUALIFY from_status <> to_status"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed quotes that deviate by more than 10% from their asset's baseline price."""
    lake = Lake.scratch(spark)
    quotes.store_alert_baselines(read_dataset(spark, data_dir, "asset_history"), lake)
    snapshots = stream_dataset(spark, data_dir, "processed_batch")
    quotes.follow_alerts(snapshots, lake).awaitTermination()
    return quotes.price_alerts_table(lake).read().drop("reference_date")


STREAM_PRICE_ALERTS_SQL = f"""
    WITH stored AS (
        SELECT id, max(ingestion_timestamp) AS stored_at,
               arg_max(price_usd, ingestion_timestamp) AS stored_usd
        FROM {sql.PRICE_POINTS} GROUP BY id)
    SELECT DISTINCT id, ingestion_timestamp, price_usd, stored_at, stored_usd,
           price_usd / stored_usd AS price_ratio
    FROM {sql.select_valid_measures("processed_batch", "price_usd")} JOIN stored USING (id)
    WHERE ingestion_timestamp > stored_at AND (price_ratio > 1.1 OR price_ratio < 0.9)"""


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily data quality counts from a stream."""
    lake = Lake.scratch(spark)
    snapshots = stream_dataset(spark, data_dir, "asset_history")
    monitors.follow_quality(snapshots, lake).awaitTermination()
    return (
        monitors.daily_quality_table(lake)
        .read()
        .select(
            "reference_date",
            "total_rows",
            "distinct_assets",
            "null_price_usd",
            "null_symbol",
            "suspicious_rows",
        )
    )


STREAM_QUALITY_COUNTS_SQL = f"""
    SELECT {sql.utc_day()} AS reference_date, count(*) AS total_rows,
           count(DISTINCT id) AS distinct_assets, count(*) - count(price_usd) AS null_price_usd,
           count(*) - count(symbol) AS null_symbol,
           count(*) FILTER {sql.IS_SUSPICIOUS} AS suspicious_rows
    FROM {sql.HISTORY} GROUP BY ALL"""


def stream_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed requests from the response stream into outage episodes per asset."""
    lake = Lake.scratch(spark)
    responses = stream_dataset(spark, data_dir, "asset_responses")
    monitors.follow_failures(responses, lake).awaitTermination()
    return monitors.get_failure_episodes(lake)


STREAM_FAILURE_EPISODES_SQL = """
    WITH failures AS (
        SELECT *, fetched_at - INTERVAL 6 HOURS
                  >= lag(fetched_at) OVER (PARTITION BY asset_id_param ORDER BY fetched_at) AS opens
        FROM (SELECT DISTINCT * FROM asset_responses WHERE status IS DISTINCT FROM 200)),
    numbered AS (
        SELECT *, count(*) FILTER (opens)
                  OVER (PARTITION BY asset_id_param ORDER BY fetched_at) AS episode
        FROM failures)
    SELECT asset_id_param, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
           count(*) AS failures, count(*) FILTER (status = 429) AS throttled
    FROM numbered GROUP BY asset_id_param, episode"""
