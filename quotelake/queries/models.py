"""Machine learning queries. Each query trains a model, saves it and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import Lake
from quotelake.learning import anomalies, forecasts, segments
from quotelake.sources.datasets import read_dataset


def asset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four segments by price movement, turnover and size."""
    history = read_dataset(spark, data_dir, "asset_history")
    return segments.fit_segments(history, Lake.scratch(spark).path("models/segments"))


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each asset's probability of closing higher on each day of the last two weeks."""
    history = read_dataset(spark, data_dir, "asset_history")
    return forecasts.predict_direction(
        history, Lake.scratch(spark).path("models/direction")
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each asset's volume one day ahead for each day of the last two weeks."""
    history = read_dataset(spark, data_dir, "asset_history")
    return forecasts.forecast_volume(history, Lake.scratch(spark).path("models/volume"))


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each snapshot for price, volume and supply anomalies against its asset's profile."""
    history = read_dataset(spark, data_dir, "asset_history")
    profiles = anomalies.fit_anomaly_profiles(history, Lake.scratch(spark))
    return anomalies.score_snapshots(history, profiles.read())
