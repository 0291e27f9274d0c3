"""Daily market-wide analytics.

Every query first reduces history to one row per asset and day, so per-asset window partitions are
bounded by the number of days regardless of polling frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lag,
    lit,
    product,
    struct,
    when,
)

from quotelake.functions.labels import market_cap_band, price_status
from quotelake.functions.numbers import is_finite, is_finite_positive
from quotelake.functions.times import utc_date
from quotelake.operators.slices import Slices, row_number, total_sum
from quotelake.operators.snapshots import (
    drop_null_keys,
    get_latest_per_day,
    get_latest_snapshots,
    select_valid_measures,
    with_labels,
)
from quotelake.session import materialize

SUBTOTAL_LABEL = "ALL"
MOVERS_PER_SIDE = 10

# Daily price ratios outside these bounds are treated as bad quotes and excluded from the index.
PLAUSIBLE_DAILY_RATIO = (0.2, 5.0)
INDEX_BASE_VALUE = 100.0


def _lag_by_asset(column: str) -> Column:
    """Return the value of `column` on the asset's previous available date."""
    return lag(column).over(Window.partitionBy("id").orderBy("reference_date"))


def compute_market_overview(history: DataFrame) -> DataFrame:
    """Aggregate asset count, market cap and volume by day, cap band and status, with subtotals."""
    snapshots = drop_null_keys(history).withColumn("reference_date", utc_date())
    measures = ["market_cap_usd", "volume_usd24_hr", "change_percent24_hr"]
    daily = with_labels(
        get_latest_snapshots(snapshots, measures, keys=["id", "reference_date"])
    )

    def sum_finite_positive(measure: str) -> Column:
        return F.sum(when(is_finite_positive(measure), col(measure)).otherwise(0.0))

    day = "reference_date"
    band = "market_cap_band"
    status = "price_status"
    aggregations = {
        "assets": count("*"),
        "total_cap_usd": sum_finite_positive("market_cap_usd"),
        "total_volume_usd": sum_finite_positive("volume_usd24_hr"),
    }
    grouping_sets = [[day, band, status], [day, band], [day, status], [day]]
    return (
        daily.groupingSets(grouping_sets, day, band, status)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .fillna(SUBTOTAL_LABEL, [band, status])
    )


def compute_market_dominance(history: DataFrame) -> DataFrame:
    """Compute each asset's daily share of total market cap, rank and day-over-day rank gain."""
    market_caps = materialize(
        get_latest_per_day(
            select_valid_measures(history, "market_cap_usd"), "market_cap_usd"
        )
    )
    daily = market_caps.withColumn("smallness", -col("market_cap_usd"))
    slices = Slices.plan(daily, ["reference_date"], ["smallness", "id"])
    ranked = slices.scan(daily, place=row_number(), market=total_sum("market_cap_usd"))
    has_previous_day = _lag_by_asset("reference_date") == date_sub("reference_date", 1)
    return ranked.select(
        "id",
        "reference_date",
        "market_cap_usd",
        (col("market_cap_usd") / col("market")).alias("cap_share"),
        "place",
        when(has_previous_day, _lag_by_asset("place") - col("place")).alias(
            "places_gained"
        ),
    )


def get_top_movers(history: DataFrame, top_n: int = MOVERS_PER_SIDE) -> DataFrame:
    """Return the `top_n` gainers and `top_n` losers for each day."""
    change_column = "change_percent24_hr"
    daily = get_latest_per_day(
        drop_null_keys(history).filter(is_finite(change_column)), change_column
    )
    status_window = Window.partitionBy("reference_date", "price_status")
    rank = F.row_number().over(status_window.orderBy(F.abs(change_column).desc(), "id"))
    return (
        daily.filter(col(change_column) != 0)
        .withColumn("price_status", price_status())
        .select(
            "reference_date", "price_status", rank.alias("place"), "id", change_column
        )
        .filter(col("place") <= top_n)
    )


def detect_band_changes(history: DataFrame) -> DataFrame:
    """Return the days on which an asset's market cap band changed from its previous close."""
    daily = get_latest_per_day(
        select_valid_measures(history, "market_cap_usd"), "market_cap_usd"
    )
    return (
        daily.withColumn("to_band", market_cap_band())
        .select(
            "id",
            "reference_date",
            _lag_by_asset("reference_date").alias("previous_date"),
            _lag_by_asset("to_band").alias("from_band"),
            "to_band",
            "market_cap_usd",
        )
        .filter("from_band != to_band")
    )


def compute_chained_index(history: DataFrame) -> DataFrame:
    """Compute a cap-weighted price index, chain-linked daily over assets present on both days."""
    measures = ("price_usd", "market_cap_usd")
    daily = get_latest_per_day(select_valid_measures(history, *measures), *measures)
    ratio = col("price_usd") / _lag_by_asset("price_usd")
    weight = when(
        ratio.between(*PLAUSIBLE_DAILY_RATIO), _lag_by_asset("market_cap_usd")
    )
    price_ratios = daily.select(
        "reference_date",
        _lag_by_asset("reference_date").alias("since"),
        ratio.alias("ratio"),
        weight.alias("weight"),
    )
    # Aggregate assets by their previous observation date. Only the most recent group can match
    # the index's previous date.
    daily_growth = (
        price_ratios.groupBy("reference_date", "since")
        .agg(
            count("weight").alias("members"),
            (F.sum(col("weight") * col("ratio")) / F.sum("weight")).alias("growth"),
        )
        .groupBy("reference_date")
        .agg(F.max(struct("since", "members", "growth")).alias("step"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("reference_date")
    is_linked = col("step.since") == lag("reference_date").over(date_window)
    return daily_growth.select(
        "reference_date",
        when(is_linked, col("step.members")).otherwise(0).alias("members"),
        coalesce(when(is_linked, col("step.growth")), lit(1.0)).alias("growth"),
    ).withColumn("index_level", INDEX_BASE_VALUE * product("growth").over(date_window))
