"""Price consistency and anomaly checks for asset quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from quotelake.functions.numbers import is_finite, is_finite_positive
from quotelake.functions.times import MICROS_PER_HOUR, subtract_hours, micros_between
from quotelake.operators.series import as_of_join, find_consecutive_runs
from quotelake.operators.slices import lead_struct, lag_struct
from quotelake.operators.snapshots import (
    drop_null_keys,
    get_price_points,
    build_price_series,
    plan_time_slices,
    select_valid_measures,
)
from quotelake.schemas import BULK_TO_HISTORY


def find_market_cap_mismatches(
    history: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Find assets whose market cap differs from price * supply beyond a relative `tolerance`."""
    valid_rows = history.filter(isnotnull("id"))
    for measure in ("price_usd", "supply", "market_cap_usd"):
        valid_rows = valid_rows.filter(is_finite_positive(measure))
    # The product of two tiny values can underflow to zero. Treat the null ratio as a mismatch.
    ratio = try_divide("market_cap_usd", col("price_usd") * col("supply"))
    is_mismatch = ~coalesce(ratio.between(1 - tolerance, 1 + tolerance), lit(False))
    return (
        valid_rows.groupBy("id")
        .agg(
            count("*").alias("checked_rows"),
            count_if(is_mismatch).alias("mismatched_rows"),
            F.max(when(is_mismatch, col("ingestion_timestamp"))).alias(
                "last_mismatch_at"
            ),
        )
        .filter("mismatched_rows > 0")
    )


def find_price_spikes(history: DataFrame, factor: float = 5) -> DataFrame:
    """Find prices at least `factor` times above or below both the previous and the next price."""
    points, slices = build_price_series(history)
    with_neighbors = slices.scan(
        points, before=lag_struct("price_usd"), after=lead_struct("price_usd")
    )
    price = col("price_usd")
    prev_price = col("before.price_usd")
    next_price = col("after.price_usd")
    is_peak = (price >= factor * prev_price) & (price >= factor * next_price)
    is_dip = (prev_price >= factor * price) & (next_price >= factor * price)
    return with_neighbors.filter(is_peak | is_dip).select(
        "id",
        "ingestion_timestamp",
        price,
        prev_price.alias("previous_usd"),
        next_price.alias("next_usd"),
    )


def find_flat_price_periods(
    history: DataFrame, min_snapshots: int = 3, min_hours: int = 48
) -> DataFrame:
    """Find constant-price periods spanning at least `min_snapshots` snapshots and `min_hours`."""
    points, slices = build_price_series(history)
    return (
        find_consecutive_runs(points, slices, ["price_usd"])
        .filter(col("points") >= min_snapshots)
        .filter(micros_between("first_at", "last_at") >= min_hours * MICROS_PER_HOUR)
        .select(
            "id",
            col("first_at").alias("frozen_from"),
            col("last_at").alias("frozen_to"),
            "price_usd",
            col("points").alias("snapshots"),
        )
    )


def find_price_change_mismatches(
    history: DataFrame, tolerance_points: float = 2
) -> DataFrame:
    """Find snapshots whose 24-hour change disagrees with the price stored 24-25 hours earlier."""
    quotes = drop_null_keys(history).filter(is_finite_positive("price_usd"))
    reported_change = col("change_percent24_hr")
    finite_change = when(is_finite(reported_change), reported_change).alias(
        "change_percent24_hr"
    )
    quote = struct("price_usd", finite_change)
    points = (
        quotes.groupBy("id", "ingestion_timestamp")
        .agg(F.max(quote).alias("quote"))
        .select("id", "ingestion_timestamp", "quote.*")
    )
    lookback_time = subtract_hours("ingestion_timestamp", 24)
    slice_times = explode(array("ingestion_timestamp", lookback_time)).alias(
        "ingestion_timestamp"
    )
    slices = plan_time_slices(quotes.select("id", slice_times))
    implied_change = (col("price_usd") / col("base.price_usd") - 1) * 100
    return (
        as_of_join(
            points, points.drop("change_percent24_hr"), slices, lookback_time, "base"
        )
        .filter(
            col("base.ingestion_timestamp") >= subtract_hours("ingestion_timestamp", 25)
        )
        .filter(F.abs(reported_change - implied_change) > tolerance_points)
        .select(
            "id",
            "ingestion_timestamp",
            col("base.ingestion_timestamp").alias("base_at"),
            reported_change,
            implied_change.alias("implied_percent"),
        )
    )


def compare_bulk_to_history(
    bulk_history: DataFrame, history: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """As-of join each bulk price to the latest history price within `lookback_hours`, if any."""
    bulk_quotes = select_valid_measures(
        bulk_history.withColumnsRenamed(BULK_TO_HISTORY), "price_usd"
    )
    history_quotes = select_valid_measures(history, "price_usd")
    timestamp = col("ingestion_timestamp")
    slices = plan_time_slices(bulk_quotes.unionByName(history_quotes))
    is_recent = col("known.ingestion_timestamp") >= subtract_hours(
        timestamp, lookback_hours
    )
    matched_quote = when(is_recent, col("known"))
    return as_of_join(
        get_price_points(bulk_quotes), history_quotes, slices, timestamp, "known"
    ).select(
        "id",
        timestamp,
        col("price_usd").alias("bulk_usd"),
        matched_quote["ingestion_timestamp"].alias("matched_at"),
        matched_quote["price_usd"].alias("history_usd"),
        (col("price_usd") / matched_quote["price_usd"]).alias("price_ratio"),
    )
