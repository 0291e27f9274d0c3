"""Small-file compaction for the raw and processed layers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit
from pyspark.sql.types import StructType

from quotelake.functions.times import utc_date
from quotelake.lake import Lake
from quotelake.schemas import DATA_FILE, UTC_DAY
from quotelake.sinks.layers import AssetDayLayer
from quotelake.sinks.processed import processed_layer
from quotelake.sinks.raw import asset_layer

TARGET_FILE_BYTES = 128 << 20
FOLDER_KEY = ["layer", "asset_id_param", "folder_date"]


def compact_layers(
    lake: Lake, cutoff_date: date, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each asset's daily partitions before `cutoff_date` to one file per `target_bytes`.

    Rows and columns are unchanged. Later partitions and those with few enough files are skipped.
    """
    raw = asset_layer(lake.spark, lake.asset_archive)
    processed = processed_layer(lake.spark, lake.processed)
    for layer, partition_date in (
        (raw, concat_ws("-", "year", "month", "day")),
        (processed, col(UTC_DAY)),
    ):
        layer.recover()
        if layer.has_data():
            layer.merge_files(
                partition_date.try_cast("date") < cutoff_date, target_bytes
            )


def build_layer_inventory(lake: Lake) -> DataFrame:
    """Return the row count, time range and data file count per layer, asset and day."""
    raw = asset_layer(lake.spark, lake.asset_archive)
    processed = processed_layer(lake.spark, lake.processed)
    df = _scan_asset_timestamps(raw, "raw", "fetched_at")
    if processed.has_data():
        df = df.union(
            _scan_asset_timestamps(processed, "processed", "ingestion_timestamp")
        )
    with_date = df.withColumn("folder_date", utc_date("fetched_at"))
    return with_date.groupBy(*FOLDER_KEY).agg(
        count("*").alias("stored_rows"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        count_distinct(DATA_FILE).alias("files"),
    )


def _scan_asset_timestamps(
    layer: AssetDayLayer, layer_name: str, timestamp_column: str
) -> DataFrame:
    schema = StructType.fromDDL(f"asset_id_param string, {timestamp_column} timestamp")
    return layer.scan_columns(schema).withColumn("layer", lit(layer_name))
