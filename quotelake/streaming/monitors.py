"""Streaming monitors for data quality and service failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lag, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    period_start,
    utc_date,
)
from quotelake.lake import Lake
from quotelake.operators.snapshots import replace_nan_with_null
from quotelake.quality.history import quality_count_exprs
from quotelake.quality.requests import is_failure, is_throttled
from quotelake.schemas import MEASURES
from quotelake.session import cached
from quotelake.sinks.tables import Table
from quotelake.sources.service import deduplicate_responses
from quotelake.streaming.runner import start

EPISODE_GAP_HOURS = 6


def daily_quality_table(lake: Lake) -> Table:
    """Return the table of row, asset, critical-null and suspicious-row counts per UTC day."""
    return lake.table("daily_quality", "month", "reference_date")


def follow_quality(
    snapshots: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep `daily_quality_table` up to date. Late rows count toward their own reference date."""
    day = utc_date().alias("reference_date")
    projected_df = snapshots.select("id", "rank", "symbol", *MEASURES, day)
    return start(
        replace_nan_with_null(projected_df), recount_days, lake, "daily_quality", every
    )


def recount_days(snapshots: DataFrame, lake: Lake, batch_id: int) -> None:
    """Process one micro-batch of `follow_quality`.

    Duplicate rows are counted, so only `batch_id` distinguishes a replay from new data. Partial
    counts are stored per batch, day and asset, which also keeps the distinct asset count exact.
    """
    count_exprs = quality_count_exprs("price_usd", "symbol")
    counts_table = lake.table("quality_tallies", "reference_date", "id")
    batch_id_col = lit(batch_id).cast("bigint").alias("batch_id")
    grouped = snapshots.groupBy("reference_date", "id", batch_id_col)
    counts_table.append_missing(
        grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items())),
        ["reference_date", "id", "batch_id"],
    )
    totals_df = (
        counts_table.read()
        .filter(counts_table.within(counts_table.partitions_of(snapshots)))
        .groupBy("reference_date")
        .agg(
            count_distinct("id").alias("distinct_assets"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .withColumn("month", trunc("reference_date", "month"))
    )
    with cached(totals_df):
        daily_quality_table(lake).replace_rows(totals_df, ["reference_date"])


def _failure_periods_table(lake: Lake) -> Table:
    return lake.table("failure_periods", "received_on", "asset_id_param")


def follow_failures(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Record each failed request once, for use by `get_failure_episodes`."""
    failures_df = responses.filter(is_failure()).select(
        "response_id",
        "asset_id_param",
        "fetched_at",
        is_throttled().alias("throttled"),
        utc_date("fetched_at").alias("received_on"),
    )
    return start(failures_df, summarize_failures, lake, "failures", every)


def summarize_failures(batch: DataFrame, lake: Lake, batch_id: int) -> None:
    """Process one micro-batch of `follow_failures`.

    Failures are aggregated per asset in tumbling windows of `EPISODE_GAP_HOURS`. Failures in one
    window always belong to the same episode, so even an asset failing all day needs only four rows.
    """
    failures_table = lake.table("failed_requests", "received_on", "asset_id_param")
    failures_table.append_missing(deduplicate_responses(batch), ["response_id"])
    affected_partitions = failures_table.partitions_of(batch)
    period_col = period_start("fetched_at", EPISODE_GAP_HOURS).alias("period_start")
    periods_df = (
        failures_table.read()
        .filter(failures_table.within(affected_partitions))
        .groupBy("asset_id_param", period_col, "received_on")
        .agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            count("*").alias("failures"),
            count_if("throttled").alias("throttled"),
        )
    )
    _failure_periods_table(lake).replace_partitions(periods_df, affected_partitions)


def get_failure_episodes(lake: Lake) -> DataFrame:
    """Return each asset's outages: sequences of failures less than `EPISODE_GAP_HOURS` apart."""
    asset_window = Window.partitionBy("asset_id_param").orderBy("period_start")
    gap_micros = micros_between(lag("last_failure").over(asset_window), "first_failure")
    return (
        _failure_periods_table(lake)
        .read()
        .withColumn("after_pause", gap_micros >= EPISODE_GAP_HOURS * MICROS_PER_HOUR)
        .withColumn("episode", count_if("after_pause").over(asset_window))
        .groupBy("asset_id_param", "episode")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
            F.sum("throttled").alias("throttled"),
        )
        .drop("episode")
    )
