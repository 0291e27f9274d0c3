"""Asset coverage checks: freshness, date gaps, key skew, and id and symbol consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    isnotnull,
    lead,
    lit,
    struct,
    upper,
)

from quotelake.functions.text import strip
from quotelake.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from quotelake.operators.components import find_component_roots
from quotelake.operators.joins import with_group_aggregate
from quotelake.operators.snapshots import drop_null_keys, select_valid_measures
from quotelake.session import materialize

STALE_AFTER_HOURS = 24
HEAVY_HITTER_PERCENT = 1
MAX_ID_CHANGE_GAP_DAYS = 7


def find_stale_assets(
    history: DataFrame, max_lag_hours: int = STALE_AFTER_HOURS
) -> DataFrame:
    """Return assets last seen more than `max_lag_hours` before the latest snapshot of any asset."""
    last_seen = (
        drop_null_keys(history)
        .groupBy("id")
        .agg(F.max("ingestion_timestamp").alias("last_seen"))
    )
    lag_micros = micros_between("last_seen", last_seen.agg(F.max("last_seen")).scalar())
    return last_seen.filter(lag_micros > max_lag_hours * MICROS_PER_HOUR).withColumn(
        "hours_behind", floor(lag_micros / MICROS_PER_HOUR)
    )


def find_date_gaps(history: DataFrame) -> DataFrame:
    """Return the ranges of missing UTC dates between each asset's first and last snapshot."""
    days = drop_null_keys(history).select("id", utc_date().alias("day")).distinct()
    next_day = lead("day").over(Window.partitionBy("id").orderBy("day"))
    return days.select(
        "id",
        date_add("day", 1).alias("gap_start"),
        date_sub(next_day, 1).alias("gap_end"),
        (datediff(next_day, "day") - 1).alias("days_missing"),
    ).filter("days_missing > 0")


def find_heavy_hitters(
    history: DataFrame, min_percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return exact counts for ids with at least `min_percent` of the rows that have an id."""
    rows_with_id = history.filter(isnotnull("id"))
    counts = rows_with_id.groupBy("id").agg(count("*").alias("snapshots"))
    total_rows = counts.agg(F.sum("snapshots")).scalar()
    return counts.filter(col("snapshots") * 100 >= total_rows * min_percent)


def find_symbol_collisions(history: DataFrame) -> DataFrame:
    """Return assets that share a current symbol, ignoring case and surrounding whitespace."""
    normalized = (
        drop_null_keys(history)
        .withColumn("symbol", upper(strip("symbol")))
        .filter("symbol != ''")
    )
    latest = F.max(struct("ingestion_timestamp", "symbol"))
    current_symbols = normalized.groupBy("id").agg(latest["symbol"].alias("symbol"))
    with_counts = with_group_aggregate(
        current_symbols, ["symbol"], "sharing_ids", F.sum, lit(1), spread_by="id"
    )
    return with_counts.filter("sharing_ids > 1")


def group_id_aliases(history: DataFrame) -> DataFrame:
    """Group aliases of the same asset as connected components of requested and returned ids."""
    edges = materialize(history.select("id", "asset_id_param").distinct())
    ids = (
        edges.select(explode(array("id", "asset_id_param")).alias("id"))
        .dropna()
        .distinct()
    )
    roots = find_component_roots(edges.dropna()).withColumnRenamed("node", "id")
    members = ids.join(roots, "id", "left").select(
        "id", coalesce("root", "id").alias("group_id")
    )
    return with_group_aggregate(
        members, ["group_id"], "group_size", F.sum, lit(1), spread_by="id"
    )


def find_id_changes(
    history: DataFrame, max_gap_days: int = MAX_ID_CHANGE_GAP_DAYS
) -> DataFrame:
    """Return asset id changes as one-to-one `old_id`, `new_id` pairs.

    Two ids match if the API returned one when the other was requested, and the new id's quotes
    start 0 to `max_gap_days` days after the old id's last day. Ambiguous matches are excluded.
    """
    date_ranges = (
        select_valid_measures(history, "price_usd")
        .groupBy("id")
        .agg(F.min(utc_date()), F.max(utc_date()))
    )
    bidirectional_pairs = expr(
        "stack(2, id, asset_id_param, asset_id_param, id) AS (old_id, new_id)"
    )
    candidates = materialize(
        history.filter("id != asset_id_param")
        .select(bidirectional_pairs)
        .distinct()
        .join(date_ranges.toDF("old_id", "old_first", "old_last"), "old_id")
        .join(date_ranges.toDF("new_id", "new_first", "new_last"), "new_id")
        .filter(datediff("new_first", "old_last").between(0, max_gap_days))
        .filter("old_first < new_first AND old_last < new_last")
        .select("old_id", "new_id")
    )

    def get_unique_matches(key_column: str, match_column: str) -> DataFrame:
        matches = candidates.groupBy(key_column).agg(
            F.max(match_column).alias(match_column), count("*").alias("n")
        )
        return matches.filter("n = 1").select("old_id", "new_id")

    return get_unique_matches("old_id", "new_id").intersect(
        get_unique_matches("new_id", "old_id")
    )
