"""Anomaly detection for snapshots, using per-asset baselines.

Static rules catch invalid values. This module catches valid values that are outliers for the
asset, such as a price ten times that of the surrounding days or a 5% jump in a USD-pegged asset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    ln,
    median,
    percentile_approx,
    unix_date,
    when,
)

from quotelake.analytics.performance import asset_day_window
from quotelake.functions.numbers import is_finite_positive
from quotelake.functions.times import period_start, utc_date
from quotelake.lake import Lake
from quotelake.operators.medians import array_median
from quotelake.operators.series import as_of_join
from quotelake.operators.snapshots import (
    drop_null_keys,
    plan_time_slices,
    replace_nan_with_null,
)
from quotelake.sinks.tables import Table, id_bucket

SCORED_MEASURES = {
    "price": "price_usd",
    "volume": "volume_usd24_hr",
    "supply": "supply",
}

# Lower bound on each measure's scale in log space, so a constant series never has a zero scale.
MIN_SCALE = {"price": 0.005, "volume": 0.1, "supply": 0.01}
ANOMALY_THRESHOLD = 8.0

_NEIGHBOUR_WINDOW_DAYS = 3
_MAD_TO_STANDARD_DEVIATION = 1.4826
# The minimum scale is doubled at this many days of history, and grows further with fewer.
_SHORT_HISTORY_DAYS = 20


def _log_value(measure: str) -> Column:
    column = SCORED_MEASURES[measure]
    return when(is_finite_positive(column), ln(column))


def fit_anomaly_profiles(history: DataFrame, lake: Lake) -> Table:
    """Compute and store each measure's baseline and scale in log space, per asset and day.

    The baseline is the median of the neighbouring days, so it tracks trends and is robust to an
    outlier day. The scale comes from the asset's median absolute deviation (MAD) from its
    baselines across all days.
    """

    def compute_baseline(measure: str) -> Column:
        preceding = collect_list(measure).over(
            asset_day_window().rowsBetween(-_NEIGHBOUR_WINDOW_DAYS, -1)
        )
        following = collect_list(measure).over(
            asset_day_window().rowsBetween(1, _NEIGHBOUR_WINDOW_DAYS)
        )
        return coalesce(array_median(concat(preceding, following)), col(measure))

    def compute_scale(measure: str) -> Column:
        asset_window = Window.partitionBy("id")
        mad = median(F.abs(col(measure) - col(f"{measure}_level"))).over(asset_window)
        min_scale = MIN_SCALE[measure] * (
            1 + _SHORT_HISTORY_DAYS / count("*").over(asset_window)
        )
        return greatest(mad * _MAD_TO_STANDARD_DEVIATION, min_scale)

    valid_from = period_start("ingestion_timestamp", 24).alias("valid_from")
    profiles = (
        drop_null_keys(history)
        .groupBy("id", valid_from, unix_date(utc_date()).alias("day_no"))
        .agg(
            *(
                percentile_approx(_log_value(n), 0.5, 1_000).alias(n)
                for n in SCORED_MEASURES
            )
        )
        .withColumns(
            {f"{name}_level": compute_baseline(name) for name in SCORED_MEASURES}
        )
        .withColumns(
            {f"{name}_spread": compute_scale(name) for name in SCORED_MEASURES}
        )
        .drop("day_no", *SCORED_MEASURES)
    )
    table = lake.table("asset_profiles", "bucket", "id", "valid_from")
    table.replace_all(profiles.withColumn("bucket", id_bucket()))
    return table


def score_snapshots(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute an absolute robust z-score per measure for each distinct snapshot.

    Each snapshot uses the latest profile as of its timestamp, so new batches can be scored too.
    A score is null if the value is not finite and positive or the asset has no profile yet.
    """
    cleaned_df = replace_nan_with_null(drop_null_keys(snapshots))
    distinct_df = cleaned_df.select(
        "id", "ingestion_timestamp", *SCORED_MEASURES.values()
    ).distinct()
    baselines_df = profiles.drop("bucket").withColumnRenamed(
        "valid_from", "ingestion_timestamp"
    )
    scores = {
        f"{name}_score": F.abs(_log_value(name) - col(f"usual.{name}_level"))
        / col(f"usual.{name}_spread")
        for name in SCORED_MEASURES
    }
    return (
        as_of_join(
            distinct_df,
            baselines_df,
            plan_time_slices(cleaned_df),
            col("ingestion_timestamp"),
            "usual",
        )
        .withColumns(scores)
        .withColumn("anomaly_score", greatest(*scores))
        .withColumn(
            "is_anomaly", (col("anomaly_score") >= ANOMALY_THRESHOLD).eqNullSafe(True)
        )
        .drop("usual")
    )
