"""Per-asset performance metrics: returns, risk, trends and volume spikes."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    ln,
    min_by,
    size,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from quotelake.functions.times import subtract_hours
from quotelake.operators.correlation import find_correlated_series
from quotelake.operators.medians import array_median
from quotelake.operators.series import as_of_join, exponential_moving_averages
from quotelake.operators.snapshots import (
    get_latest_per_day,
    build_price_series,
    plan_time_slices,
    select_valid_measures,
)
from quotelake.session import materialize

LOOKBACK_DAYS = (1, 7, 30)
MIN_PAIRED_DAYS = 14
TREND_HALF_LIFE_HOURS = {"fast_usd": 24, "slow_usd": 168}


def asset_day_window() -> WindowSpec:
    """Return a per-asset window ordered by day, with range bounds measured in calendar days.

    Expects input from `get_daily_values`, with `day_no` and at most one row per asset and day.
    """
    return Window.partitionBy("id").orderBy("day_no")


def get_daily_values(history: DataFrame, measure: str) -> DataFrame:
    """Return each asset's latest valid `measure` per UTC day, with the epoch day as `day_no`."""
    daily = get_latest_per_day(select_valid_measures(history, measure), measure)
    return daily.withColumn("day_no", unix_date("reference_date"))


def compute_daily_returns(history: DataFrame) -> DataFrame:
    """Compute daily `close_usd`, `previous_usd` and `log_return` for each asset.

    `previous_usd` and `log_return` are null if the previous calendar day has no close.
    """
    closes = get_daily_values(history, "price_usd").withColumnRenamed(
        "price_usd", "close_usd"
    )
    previous_close = F.max("close_usd").over(asset_day_window().rangeBetween(-1, -1))
    return closes.withColumn("previous_usd", previous_close).withColumn(
        "log_return", ln(col("close_usd") / col("previous_usd"))
    )


def compute_rolling_statistics(history: DataFrame) -> DataFrame:
    """Compute moving averages and volatility over calendar days, without filling missing days."""
    window_7d = asset_day_window().rangeBetween(-6, 0)
    window_30d = asset_day_window().rangeBetween(-29, 0)
    return compute_daily_returns(history).select(
        "id",
        "reference_date",
        "close_usd",
        "log_return",
        avg("close_usd").over(window_7d).alias("mean_7d"),
        avg("close_usd").over(window_30d).alias("mean_30d"),
        stddev_samp("log_return").over(window_30d).alias("volatility_30d"),
    )


def compute_price_changes(history: DataFrame) -> DataFrame:
    """Compare each asset's latest price to its first and to those as of `LOOKBACK_DAYS` earlier."""
    quotes = select_valid_measures(history, "price_usd")
    timestamp = col("ingestion_timestamp")
    # For both the first and the latest quote, break timestamp ties by taking the highest price.
    first_and_latest = quotes.groupBy("id").agg(
        F.max(struct(timestamp, "price_usd")).alias("newest"),
        min_by("price_usd", struct(timestamp, -col("price_usd"))).alias("first_usd"),
    )
    lookbacks = materialize(first_and_latest).withColumn(
        "days", explode(lit(list(LOOKBACK_DAYS)))
    )
    cutoff = subtract_hours("newest.ingestion_timestamp", col("days") * 24)
    latest_price = col("newest.price_usd")
    change = latest_price / col("base.price_usd") - 1
    return (
        as_of_join(lookbacks, quotes, plan_time_slices(quotes), cutoff, "base")
        .groupBy("id")
        .agg(
            F.max("newest.ingestion_timestamp").alias("snapshot_at"),
            F.max(latest_price).alias("price_usd"),
            *(
                F.max(when(col("days") == days, change)).alias(f"change_{days}d")
                for days in LOOKBACK_DAYS
            ),
            F.max(latest_price / col("first_usd") - 1).alias("change_total"),
        )
    )


def compute_max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery dates."""
    close = col("price_usd")
    day = col("reference_date")
    # Negate the day number so that max() breaks ties between equal highs by the earliest date.
    peak_candidate = struct(close, -col("day_no"), day)
    trough_candidate = struct(
        (close / col("peak.price_usd")).alias("ratio"), day, "peak"
    )
    daily = (
        get_daily_values(history, "price_usd")
        .withColumn("peak", F.max(peak_candidate).over(asset_day_window()))
        .withColumn("worst", F.min(trough_candidate).over(Window.partitionBy("id")))
    )
    has_drawdown = col("worst.ratio") < 1
    trough_date = col("worst.reference_date")
    has_recovered = (day > trough_date) & (close >= col("worst.peak.price_usd"))
    return daily.groupBy("id").agg(
        (1 - F.min("worst.ratio")).alias("max_drawdown"),
        F.min(when(has_drawdown, col("worst.peak.reference_date"))).alias("peak_date"),
        F.min(when(has_drawdown, trough_date)).alias("trough_date"),
        F.min(when(has_drawdown & has_recovered, day)).alias("recovered_date"),
    )


def detect_volume_spikes(
    history: DataFrame, factor: float = 3, window_days: int = 30, min_days: int = 7
) -> DataFrame:
    """Return days with at least `factor` times the median volume of the preceding `window_days`."""
    volume = col("volume_usd24_hr")
    trailing_volumes = collect_list(volume).over(
        asset_day_window().rangeBetween(-window_days, -1)
    )
    return (
        get_daily_values(history, "volume_usd24_hr")
        .withColumn("earlier", trailing_volumes)
        .filter(
            (size("earlier") >= min_days) & (volume >= factor * array_min("earlier"))
        )
        .withColumn("usual_volume", array_median(col("earlier")))
        .select("id", "reference_date", volume, "usual_volume")
        .filter(volume >= factor * col("usual_volume"))
        .withColumn("surge_ratio", volume / col("usual_volume"))
    )


def compute_betas(
    history: DataFrame, benchmark_id: str, min_days: int = MIN_PAIRED_DAYS
) -> DataFrame:
    """Compute the beta and correlation of each asset's daily returns against `benchmark_id`."""
    asset_return = col("log_return")
    market_return = col("market_return")
    returns = compute_daily_returns(history).filter(asset_return.isNotNull())
    # The benchmark has at most one return per calendar day, so it is small enough to broadcast.
    benchmark_rows = returns.filter(col("id") == benchmark_id)
    benchmark_returns = benchmark_rows.select(
        "day_no", asset_return.alias("market_return")
    )
    market_varies = F.min(market_return) < F.max(market_return)
    asset_varies = F.min(asset_return) < F.max(asset_return)
    covariance = covar_pop(asset_return, market_return)
    beta = when(asset_varies, try_divide(covariance, var_pop(market_return))).otherwise(
        0.0
    )
    correlation = try_divide(
        covariance, sqrt(var_pop(asset_return) * var_pop(market_return))
    )
    return (
        returns.join(broadcast(benchmark_returns), "day_no")
        .groupBy("id")
        .agg(
            count("*").alias("paired_days"),
            when(market_varies, beta).alias("beta"),
            when(market_varies & asset_varies, correlation).alias("correlation"),
        )
        .filter(col("paired_days") >= min_days)
    )


def find_correlated_assets(
    history: DataFrame, min_correlation: float = 0.9, min_days: int = MIN_PAIRED_DAYS
) -> DataFrame:
    """Find asset pairs with highly correlated returns over at least `min_days` overlapping days."""
    returns = compute_daily_returns(history).filter(isnotnull("log_return"))
    points = returns.select("id", "day_no", col("log_return").alias("value"))
    return find_correlated_series(points, min_correlation, min_days)


def compute_trend_signals(history: DataFrame) -> DataFrame:
    """Compute fast and slow EMAs at each snapshot; `trend_ratio` above 1 indicates an uptrend."""
    points, slices = build_price_series(history)
    averages = exponential_moving_averages(
        points, slices, "price_usd", TREND_HALF_LIFE_HOURS
    )
    return averages.withColumn("trend_ratio", col("fast_usd") / col("slow_usd"))
