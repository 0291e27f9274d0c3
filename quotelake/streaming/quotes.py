"""Streaming price jobs: current quotes, hourly candles, status changes and alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    max_by,
    struct,
    trunc,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.labels import price_status
from quotelake.functions.times import period_start, utc_date
from quotelake.lake import Lake
from quotelake.operators.joins import null_safe_join
from quotelake.operators.series import as_of_join
from quotelake.operators.slices import Slices, lag_struct
from quotelake.operators.snapshots import (
    drop_null_keys,
    recency_order_for,
    plan_time_slices,
    select_valid_measures,
    with_labels,
    replace_nan_with_null,
)
from quotelake.sinks.tables import Table, id_bucket
from quotelake.streaming.runner import start

CURRENT_COLUMNS = (
    "rank",
    "symbol",
    "price_usd",
    "market_cap_usd",
    "change_percent24_hr",
    "ingestion_timestamp",
)

QUOTE_BUCKETS = 32

# A quote triggers an alert if its ratio to the baseline price is outside these bounds.
PRICE_RATIO_BOUNDS = (0.9, 1.1)


def current_quotes_table(lake: Lake) -> Table:
    """Return the table of each asset's latest streamed snapshot and its labels."""
    return lake.table("current_quotes", "bucket", "id")


def follow_latest(
    snapshots: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the stream that updates `current_quotes`, keeping one state row per asset."""
    latest_struct = F.max(struct(*recency_order_for(CURRENT_COLUMNS)))
    agg_exprs = (latest_struct[name].alias(name) for name in CURRENT_COLUMNS)
    latest = replace_nan_with_null(snapshots).groupBy("id").agg(*agg_exprs)
    updates = with_labels(latest).withColumn("bucket", id_bucket(buckets=QUOTE_BUCKETS))
    return start(
        updates, merge_quotes, lake, "current_quotes", every, output_mode="update"
    )


def merge_quotes(changed: DataFrame, lake: Lake, batch_id: int) -> None:
    """Upsert a `follow_latest` micro-batch, reading and rewriting only the affected buckets."""
    table = current_quotes_table(lake)
    buckets = table.partitions_of(changed)
    existing = table.prepare(changed.schema).filter(table.within(buckets))
    unchanged = null_safe_join(existing, changed.select("id"), ["id"], "left_anti")
    table.replace_partitions(unchanged.unionByName(changed), buckets)


def hourly_candles_table(lake: Lake) -> Table:
    """Return the table of OHLC candles per asset and UTC hour, with open and close timestamps."""
    return lake.table("hourly_candles", "reference_date", "id", "hour_start")


def follow_candles(
    snapshots: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the stream that updates `hourly_candles`. Late quotes update their hour's candle."""
    return start(
        select_valid_measures(snapshots, "price_usd"),
        merge_candles,
        lake,
        "hourly_candles",
        every,
    )


def merge_candles(quotes: DataFrame, lake: Lake, batch_id: int) -> None:
    """Merge a `follow_candles` micro-batch into the table, treating each quote as a candle."""
    new_candles = quotes.select(
        "id",
        period_start("ingestion_timestamp", 1).alias("hour_start"),
        *(
            col("price_usd").alias(f"{prefix}_usd")
            for prefix in ("open", "high", "low", "close")
        ),
        *(
            col("ingestion_timestamp").alias(f"{prefix}_at")
            for prefix in ("open", "close")
        ),
        utc_date().alias("reference_date"),
    )
    table = hourly_candles_table(lake)
    days = table.partitions_of(new_candles)
    opening = F.min(struct("open_at", "open_usd"))
    closing = F.max(struct("close_at", "close_usd"))
    merged = (
        new_candles.unionByName(
            table.prepare(new_candles.schema).filter(table.within(days))
        )
        .groupBy("id", "hour_start", "reference_date")
        .agg(
            opening["open_usd"].alias("open_usd"),
            F.max("high_usd").alias("high_usd"),
            F.min("low_usd").alias("low_usd"),
            closing["close_usd"].alias("close_usd"),
            opening["open_at"].alias("open_at"),
            closing["close_at"].alias("close_at"),
        )
    )
    table.replace_partitions(merged, days)


def status_changes_table(lake: Lake) -> Table:
    """Return the table of price status changes between an asset's consecutive snapshots."""
    return lake.table("status_changes", "reference_date", "id", "ingestion_timestamp")


def follow_statuses(
    snapshots: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the `status_changes` stream. Late rows can update or retract adjacent changes."""
    points = replace_nan_with_null(drop_null_keys(snapshots)).select(
        "id",
        "ingestion_timestamp",
        "change_percent24_hr",
        utc_date().alias("reference_date"),
    )
    return start(points, revise_status_changes, lake, "status_changes", every)


def revise_status_changes(batch: DataFrame, lake: Lake, batch_id: int) -> None:
    """Recompute status changes for the days affected by a `follow_statuses` micro-batch.

    A day's changes depend only on its own points and on each asset's last point before it. The job
    also stores each asset's first and last point per day and month, and uses these bounds to find
    changes across midnight and the later days that a late row can affect.
    """
    points = lake.table("status_points", "reference_date", "id", "ingestion_timestamp")
    changes = status_changes_table(lake)
    points.append(batch)
    days = points.partitions_of(batch)

    _merge_period_bounds(batch, lake)
    days |= changes.partitions_of(
        _get_first_daily_points(lake, days).filter("follows_days")
    )
    lagged = _with_intraday_lag(points.read().filter(points.within(days))).unionByName(
        _get_first_daily_points(lake, days)
        .filter(changes.within(days))
        .drop("follows_days")
    )
    transitions = lagged.filter(isnotnull("before")).select(
        "id",
        "ingestion_timestamp",
        col("before.ingestion_timestamp").alias("previous_at"),
        price_status("before.change_percent24_hr").alias("from_status"),
        price_status().alias("to_status"),
        "reference_date",
    )
    changes.replace_partitions(transitions.filter("from_status != to_status"), days)


def _period_bounds_table(lake: Lake, period: str) -> Table:
    """Return the table of each asset's `first` and `last` point per day or month.

    `reference_date` is the date of the first point.
    """
    return lake.table(f"status_{period}_ends", "month", "id", "reference_date")


def _merge_period_bounds(batch: DataFrame, lake: Lake) -> None:
    point = struct("ingestion_timestamp", "change_percent24_hr")
    month = trunc("reference_date", "month").alias("month")
    updates = batch.select(
        "id", "reference_date", point.alias("first"), point.alias("last"), month
    )
    months = _period_bounds_table(lake, "day").partitions_of(updates)
    # For both bounds, break timestamp ties by the highest `change_percent24_hr`.
    earliest = struct(
        -unix_micros("first.ingestion_timestamp"), "first.change_percent24_hr"
    )
    for period, key in (("day", "reference_date"), ("month", "month")):
        table = _period_bounds_table(lake, period)
        merged = (
            updates.unionByName(
                table.prepare(updates.schema).filter(table.within(months))
            )
            .groupBy("id", "month", col(key).alias("period"))
            .agg(
                F.min("reference_date").alias("reference_date"),
                max_by("first", earliest).alias("first"),
                F.max("last").alias("last"),
            )
        )
        table.replace_partitions(merged.drop("period"), months)


def _get_first_daily_points(lake: Lake, days: set[str]) -> DataFrame:
    """Return each asset's first point per day, with the previous point in `before`.

    Months containing none of `days` are treated as a single day, so their daily rows are not read.
    """
    daily = _period_bounds_table(lake, "day")
    monthly = _period_bounds_table(lake, "month")
    in_months = daily.within({f"{day[:-2]}01" for day in days})
    bounds = (
        daily.read().filter(in_months).unionByName(monthly.read().filter(~in_months))
    )
    window = Window.partitionBy("id").orderBy("reference_date")
    return bounds.select(
        "id",
        "first.*",
        "reference_date",
        lag("last").over(window).alias("before"),
        lag(status_changes_table(lake).within(days)).over(window).alias("follows_days"),
    )


def _with_intraday_lag(points: DataFrame) -> DataFrame:
    """Deduplicate by asset and timestamp, and add the previous same-day point as `before`."""
    slices = Slices.plan(points, ["id", "reference_date"], ["ingestion_timestamp"])
    deduped = slices.greatest_of_ties(points, "change_percent24_hr")
    lagged = slices.scan(
        deduped, before=lag_struct("ingestion_timestamp", "change_percent24_hr")
    )
    return lagged.select(*points.columns, "before")


def alert_baselines_table(lake: Lake) -> Table:
    """Return the table of per-asset baseline prices used for alerts."""
    return lake.table("alert_baselines", "bucket", "id")


def price_alerts_table(lake: Lake) -> Table:
    """Return the table of quotes that deviated too far from their asset's baseline price."""
    return lake.table("price_alerts", "reference_date", "id")


def store_alert_baselines(history: DataFrame, lake: Lake) -> None:
    """Overwrite the alert baselines with each asset's latest price in `history`."""
    latest = F.max(struct("ingestion_timestamp", "price_usd")).alias("newest")
    prices = (
        select_valid_measures(history, "price_usd")
        .groupBy("id")
        .agg(latest)
        .select("id", "newest.*")
    )
    alert_baselines_table(lake).replace_all(prices.withColumn("bucket", id_bucket()))


def follow_alerts(
    snapshots: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the stream that appends out-of-bounds quotes to `price_alerts`, without duplicates.

    Only quotes newer than their asset's baseline in `alert_baselines` are checked.
    """
    return start(
        select_valid_measures(snapshots, "price_usd"),
        raise_alerts,
        lake,
        "price_alerts",
        every,
    )


def raise_alerts(quotes: DataFrame, lake: Lake, batch_id: int) -> None:
    """Compare a `follow_alerts` micro-batch with the baselines and append any new alerts."""
    timestamp = col("ingestion_timestamp")
    baselines = alert_baselines_table(lake).read().drop("bucket")
    ratio = col("price_usd") / col("stored.price_usd")
    alerts = (
        as_of_join(
            quotes.distinct(), baselines, plan_time_slices(quotes), timestamp, "stored"
        )
        .filter(
            (timestamp > col("stored.ingestion_timestamp"))
            & ~ratio.between(*PRICE_RATIO_BOUNDS)
        )
        .select(
            *quotes.columns,
            col("stored.ingestion_timestamp").alias("stored_at"),
            col("stored.price_usd").alias("stored_usd"),
            ratio.alias("price_ratio"),
            utc_date().alias("reference_date"),
        )
    )
    price_alerts_table(lake).append_missing(alerts, quotes.columns)
