"""Consistency checks between the ranks and market caps reported by the API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quotelake.operators.slices import Slices, last_non_null, lag_struct, row_number
from quotelake.operators.snapshots import get_latest_per_day, select_valid_measures
from quotelake.session import materialize


def find_rank_mismatches(history: DataFrame) -> DataFrame:
    """Find assets ordered differently by rank and by market cap in each day's latest snapshots.

    Ties share a position, and gaps in the reported ranks alone do not cause a mismatch.
    """
    valid_rows = select_valid_measures(history, "market_cap_usd", "rank").withColumn(
        "minus_rank", -col("rank")
    )
    daily = get_latest_per_day(valid_rows, "market_cap_usd", "minus_rank").selectExpr(
        "id",
        "reference_date",
        "-minus_rank AS rank",
        "market_cap_usd",
        "-market_cap_usd AS minus_cap",
    )
    ranked = _with_daily_rank(
        _with_daily_rank(daily, "rank", "reported_place"), "minus_cap", "implied_place"
    )
    rank_diff = col("reported_place") - col("implied_place")
    return (
        ranked.drop("minus_cap")
        .withColumn("place_gap", rank_diff)
        .filter("place_gap != 0")
    )


def _with_daily_rank(daily: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a per-day RANK() by ascending `order_col`, without sending a whole day to one task."""
    df = materialize(daily)
    slices = Slices.plan(df, ["reference_date"], [order_col, "id"])
    numbered = slices.scan(df, number=row_number(), before=lag_struct(order_col))
    tie_group_start = when(
        ~col(f"before.{order_col}").eqNullSafe(col(order_col)), col("number")
    )
    ranked = slices.scan(
        numbered.withColumn("opens", tie_group_start),
        **{output_col: last_non_null("opens")},
    )
    return ranked.select(*df.columns, output_col)
