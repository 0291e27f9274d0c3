"""Listings and time series for dashboard tables and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    hour,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from quotelake.functions.labels import price_status
from quotelake.functions.times import period_start, utc_date, wall_clock
from quotelake.operators.components import find_component_roots
from quotelake.operators.slices import Slices, row_number
from quotelake.operators.snapshots import (
    drop_null_keys,
    get_latest_per_day,
    get_latest_snapshots,
    get_price_points,
    recency_order_for,
    select_valid_measures,
    replace_nan_with_null,
)
from quotelake.session import materialize

LOCAL_ZONE = "America/Sao_Paulo"

LISTING_COLUMNS = (
    "asset_id_param",
    "symbol",
    "name",
    "rank",
    "price_usd",
    "market_cap_usd",
    "volume_usd24_hr",
    "change_percent24_hr",
    "ingestion_timestamp",
)
QUOTE_COLUMNS = (
    "symbol",
    "name",
    "price_usd",
    "change_percent24_hr",
    "market_cap_usd",
    "ingestion_timestamp",
)
CHARTED_MEASURES = ("price_usd", "volume_usd24_hr", "market_cap_usd")


def get_ranked_listing(history: DataFrame) -> DataFrame:
    """Each asset's newest snapshot, with its `list_position` by rank and id, nulls first."""
    latest = materialize(get_latest_snapshots(history, LISTING_COLUMNS))
    ranked = Slices.plan(latest, [], ["rank", "id"]).scan(
        latest, list_position=row_number()
    )
    return ranked.select("list_position", *LISTING_COLUMNS)


def get_current_quotes(
    history: DataFrame, watchlist: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Return the latest snapshot of each `id` in `watchlist` if its price status is in `statuses`.

    The status filter runs after the latest row is selected, so an older match is never returned.
    """
    latest = get_latest_snapshots(history, QUOTE_COLUMNS).withColumn(
        "price_status", price_status()
    )
    matching_quotes = latest.filter(col("price_status").isin(*statuses))
    return matching_quotes.join(watchlist.select("id").distinct(), "id", "left_semi")


def with_time_parts(history: DataFrame, local_zone: str = LOCAL_ZONE) -> DataFrame:
    """Add each snapshot's UTC date, wall-clock time and hour, and its date in `local_zone`."""
    utc_datetime = wall_clock("ingestion_timestamp")
    return history.withColumns(
        {
            "reference_date": utc_date(),
            "reference_datetime": utc_datetime,
            "reference_hour": hour(utc_datetime),
            "local_date": wall_clock("ingestion_timestamp", local_zone).cast("date"),
        }
    )


def build_hourly_and_daily_series(history: DataFrame) -> DataFrame:
    """Return each asset's latest snapshot per UTC hour and per UTC day, labeled by `grain`.

    Volume is already a rolling 24-hour total, so its latest value is used instead of a sum.
    Daily rows are rolled up from hourly rows, and both grains share one scan.
    """
    snapshot = struct(*recency_order_for(CHARTED_MEASURES))
    by_timestamp = replace_nan_with_null(drop_null_keys(history)).groupBy(
        "id", "ingestion_timestamp"
    )
    latest_snapshot = F.max("last").alias("last")
    hourly = (
        by_timestamp.agg(F.max(snapshot).alias("last"))
        .groupBy("id", period_start("ingestion_timestamp", 1).alias("period_start"))
        .agg(latest_snapshot, count("*").alias("snapshots"))
    )
    daily = hourly.groupBy(
        "id", period_start("period_start", 24).alias("period_start")
    ).agg(latest_snapshot, F.sum("snapshots").alias("snapshots"))
    return (
        hourly.withColumn("grain", lit("hour"))
        .unionByName(daily.withColumn("grain", lit("day")))
        .select(
            "grain",
            "id",
            "period_start",
            col("last.ingestion_timestamp").alias("snapshot_at"),
            *(f"last.{measure}" for measure in CHARTED_MEASURES),
            "snapshots",
        )
    )


def pivot_daily_closes(history: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Pivot closing prices to one row per day and one column per asset in `ids`."""
    closes = get_latest_per_day(
        select_valid_measures(history.filter(col("id").isin(*ids)), "price_usd"),
        "price_usd",
    )
    return closes.groupBy("reference_date").agg(
        *(
            F.max(when(col("id") == asset_id, col("price_usd"))).alias(asset_id)
            for asset_id in ids
        )
    )


def stitch_daily_closes(history: DataFrame, successions: DataFrame) -> DataFrame:
    """Return one close per day for each group of ids linked by `successions`.

    `group_id` is the smallest id in the connected component. Each id is aggregated to daily closes
    first to avoid skewed join keys.
    """
    latest_quote = F.max(struct("ingestion_timestamp", "price_usd", "id")).alias("last")
    return (
        select_valid_measures(history, "price_usd")
        .groupBy("id", utc_date().alias("reference_date"))
        .agg(latest_quote)
        .join(
            find_component_roots(successions).withColumnRenamed("node", "id"),
            "id",
            "left",
        )
        .withColumn("group_id", coalesce("root", "id"))
        .groupBy("group_id", "reference_date")
        .agg(
            F.max("last")["id"].alias("id"),
            F.max("last")["price_usd"].alias("close_usd"),
        )
    )


def build_end_of_day_snapshots(history: DataFrame) -> DataFrame:
    """Return each asset's end-of-day snapshots, forward-filled to the last date in `history`."""
    value_columns = ("rank", "price_usd", "market_cap_usd")
    snapshots = drop_null_keys(history).withColumn("day", utc_date())
    daily = get_latest_snapshots(
        snapshots, ["ingestion_timestamp", *value_columns], keys=["id", "day"]
    )
    end_date_exclusive = snapshots.agg(date_add(F.max("day"), 1)).scalar()
    next_snapshot_date = lead("day").over(Window.partitionBy("id").orderBy("day"))
    return (
        daily.withColumn(
            "days_shown",
            datediff(coalesce(next_snapshot_date, end_date_exclusive), "day"),
        )
        .withColumn("age_days", explode(sequence(lit(0), col("days_shown") - 1)))
        .select(
            "id",
            date_add("day", "age_days").alias("reference_date"),
            col("ingestion_timestamp").alias("snapshot_at"),
            *value_columns,
            "age_days",
        )
    )


def compute_daily_ohlc(history: DataFrame) -> DataFrame:
    """Compute each asset's open, high, low and close prices per UTC day."""
    price_point = struct("ingestion_timestamp", "price_usd")
    return (
        get_price_points(history)
        .groupBy("id", utc_date().alias("reference_date"))
        .agg(
            F.min(price_point)["price_usd"].alias("open_usd"),
            F.max("price_usd").alias("high_usd"),
            F.min("price_usd").alias("low_usd"),
            F.max(price_point)["price_usd"].alias("close_usd"),
            count("*").alias("snapshots"),
        )
    )
