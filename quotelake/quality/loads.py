"""History load checks: completeness, duplicate loads and partition correctness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)

from quotelake.functions.times import utc_date
from quotelake.operators.medians import array_median
from quotelake.operators.snapshots import count_duplicates

# A day is `short` if its asset count is below this fraction of the median of recent loaded days.
LOW_VOLUME_RATIO = 0.8
BASELINE_LOAD_DAYS = 7


def summarize_daily_loads(history: DataFrame) -> DataFrame:
    """Return each calendar day's row count, asset count and state: `missing`, `short` or `normal`."""
    # The aggregation leaves one row per day, so an unpartitioned window is safe.
    date_window = Window.orderBy("reference_date")
    prior_counts = collect_list("assets").over(
        date_window.rowsBetween(-BASELINE_LOAD_DAYS, -1)
    )
    trailing_counts = collect_list("assets").over(
        date_window.rowsBetween(1 - BASELINE_LOAD_DAYS, 0)
    )
    days_to_next = datediff(lead("reference_date").over(date_window), "reference_date")
    expanded_days = (
        history.filter(isnotnull("ingestion_timestamp"))
        .groupBy(utc_date().alias("reference_date"))
        .agg(count("*").alias("snapshots"), count_distinct("id").alias("assets"))
        .withColumns({"earlier": prior_counts, "so_far": trailing_counts})
        .withColumn("span", coalesce(days_to_next, lit(1)))
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
    )
    daily_counts = expanded_days.select(
        date_add("reference_date", "offset").alias("reference_date"),
        *(
            expr(f"if(offset = 0, {name}, 0)").alias(name)
            for name in ("snapshots", "assets")
        ),
        array_median(expr("if(offset = 0, earlier, so_far)")).alias("usual_assets"),
    )
    load_state = (
        when(col("snapshots") == 0, "missing")
        .when(col("assets") < LOW_VOLUME_RATIO * col("usual_assets"), "short")
        .otherwise("normal")
    )
    return daily_counts.withColumn("load_state", load_state)


def check_partition_health(history: DataFrame) -> DataFrame:
    """Count the rows per `ingestion_date` that compaction would move or drop as duplicates."""
    in_wrong_partition = isnotnull("ingestion_timestamp") & ~utc_date().eqNullSafe(
        col("ingestion_date")
    )
    return (
        count_duplicates(history, ["ingestion_date", "ingestion_timestamp"])
        .groupBy("ingestion_date")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.sum(when(in_wrong_partition, col("copies")).otherwise(0)).alias(
                "misfiled_rows"
            ),
            F.sum(col("copies") - 1).alias("surplus_copies"),
        )
    )


def find_duplicate_loads(bulk_history: DataFrame) -> DataFrame:
    """Return bulk loads, identified by ingestion timestamp, in which every row is duplicated."""
    timestamped_rows = bulk_history.filter(isnotnull("ingestion_timestamp"))
    return (
        count_duplicates(timestamped_rows, ["ingestion_timestamp"])
        .groupBy("ingestion_timestamp")
        .agg(
            F.sum("copies").alias("stored_rows"),
            count("*").alias("distinct_rows"),
            F.min("copies").alias("times_loaded"),
        )
        .filter("times_loaded > 1")
    )
