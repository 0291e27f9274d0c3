"""Approximate statistics from mergeable sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
)

from quotelake.functions.numbers import is_finite
from quotelake.functions.times import utc_date

PROFILED_MEASURES = (
    "price_usd",
    "market_cap_usd",
    "volume_usd24_hr",
    "change_percent24_hr",
)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The rank error of an approximate quantile is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 1_000


def estimate_distinct_assets_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct assets per day, week and month using only the stored daily HLL sketches."""
    day = col("reference_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = daily_sketches.withColumns(period_starts)
    return (
        periods.unpivot("sketch", list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("assets"))
    )


def estimate_daily_quantiles(history: DataFrame) -> DataFrame:
    """Compute the count and approximate `QUANTILES` of each measure's finite values per UTC day."""
    timestamped = history.filter(isnotnull("ingestion_timestamp"))
    dated = timestamped.withColumn("reference_date", utc_date())
    estimates = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        dated.unpivot("reference_date", list(PROFILED_MEASURES), "measure", "value")
        .filter(is_finite("value"))
        .groupBy("reference_date", "measure")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
