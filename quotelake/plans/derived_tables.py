"""Jobs that build and incrementally update tables derived from the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    struct,
    to_timestamp,
    trunc,
    when,
    xxhash64,
)

from quotelake.functions.times import utc_date
from quotelake.lake import Lake
from quotelake.operators.joins import null_safe_join
from quotelake.operators.series import find_consecutive_runs
from quotelake.operators.snapshots import (
    drop_null_keys,
    get_latest_snapshots,
    plan_time_slices,
    select_valid_measures,
)
from quotelake.schemas import PROCESSED_COLUMNS
from quotelake.sinks.tables import Table, id_bucket

ATTRIBUTE_COLUMNS = ("symbol", "name", "explorer")

# A sketch has 2 ** 14 registers: at most 16 KB, and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def upsert_latest(batch: DataFrame, lake: Lake) -> Table:
    """Bring the table of each asset's newest snapshot up to date, without reading history.

    A stored row gives way only to a strictly later one. `last_action` tells what this batch did
    to each asset: `inserted`, `updated` or `kept`.
    """
    table = lake.table("latest_snapshots", "bucket", "id")
    value_columns = [name for name in PROCESSED_COLUMNS if name != "id"]
    incoming = get_latest_snapshots(batch, value_columns)
    schema_template = incoming.withColumns(
        {"last_action": lit("inserted"), "bucket": id_bucket()}
    )
    joined = null_safe_join(
        table.prepare(schema_template.schema).select(
            "id", struct(*value_columns).alias("old")
        ),
        incoming.select("id", struct(*value_columns).alias("new")),
        ["id"],
        "full",
    )
    # Compare as structs so that a null timestamp sorts earliest.
    is_newer = struct("new.ingestion_timestamp") > struct("old.ingestion_timestamp")
    action = when(isnull("old"), "inserted").when(is_newer, "updated").otherwise("kept")
    latest_row = when(action == "kept", col("old")).otherwise(col("new"))
    merged = joined.withColumns(
        {"row": latest_row, "last_action": action, "bucket": id_bucket()}
    )
    table.replace_all(merged.select("id", "row.*", "last_action", "bucket"))
    return table


def _daily_closes_table(lake: Lake) -> Table:
    return lake.table("daily_closes", "reference_date", "id")


def _compute_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return each asset's daily close, flagged `refreshed` if any of that day's quotes is."""
    last_quote = F.max(struct("ingestion_timestamp", "price_usd"))
    return (
        quotes.groupBy("id", "ingestion_timestamp")
        .agg(
            F.max("price_usd").alias("price_usd"), F.max("refreshed").alias("refreshed")
        )
        .groupBy("id", utc_date().alias("reference_date"))
        .agg(
            last_quote["ingestion_timestamp"].alias("close_at"),
            last_quote["price_usd"].alias("close_usd"),
            count("*").alias("snapshots"),
            F.max("refreshed").alias("refreshed"),
        )
    )


def build_daily_closes(history: DataFrame, lake: Lake) -> Table:
    """Rebuild the table of closing prices and snapshot counts per asset and day."""
    table = _daily_closes_table(lake)
    table.replace_all(
        _compute_daily_closes(
            select_valid_measures(history, "price_usd").withColumn(
                "refreshed", lit(False)
            )
        )
    )
    return table


def refresh_closes(batch: DataFrame, history: DataFrame, lake: Lake) -> Table:
    """Recompute the daily closes for the assets and dates that have quotes in `batch`.

    `history` must contain all earlier batches and may already include this one.
    Only the batch's dates are read from it, and only those partitions are overwritten.
    """
    table = _daily_closes_table(lake)
    join_keys = ["id", "reference_date"]
    new_quotes = select_valid_measures(batch, "price_usd").withColumn(
        "reference_date", utc_date()
    )
    partitions = table.partitions_of(new_quotes)
    if not partitions:
        return table

    start = lit(f"{min(partitions)}T00:00:00Z")
    end = lit(f"{max(partitions)}T23:59:59.999999Z")
    affected_keys = new_quotes.select(*join_keys).distinct()
    existing_quotes = (
        select_valid_measures(history, "price_usd")
        .filter(
            col("ingestion_timestamp").between(to_timestamp(start), to_timestamp(end))
        )
        .withColumns({"reference_date": utc_date(), "refreshed": lit(False)})
        .filter(table.within(partitions))
    )
    quotes = existing_quotes.unionByName(new_quotes.withColumn("refreshed", lit(True)))
    refreshed = _compute_daily_closes(quotes).filter("refreshed")
    unchanged = (
        table.prepare(refreshed.schema)
        .filter(table.within(partitions))
        .join(affected_keys, join_keys, "left_anti")
    )
    table.replace_partitions(unchanged.unionByName(refreshed), partitions)
    return table


def build_attribute_versions(history: DataFrame) -> DataFrame:
    """Return one row per validity period of an asset's symbol, name and explorer link."""
    valid_rows = drop_null_keys(history).filter(isnotnull("symbol") & isnotnull("name"))
    slices = plan_time_slices(valid_rows)
    with_attributes = valid_rows.withColumn("attributes", struct(*ATTRIBUTE_COLUMNS))
    deduplicated = slices.greatest_of_ties(with_attributes, "attributes")
    return find_consecutive_runs(deduplicated, slices, ["attributes"]).select(
        "id",
        col("stretch_no").cast("int").alias("version_no"),
        "attributes.*",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
    )


def build_asset_dimension(history: DataFrame, lake: Lake) -> Table:
    """Write the result of `build_attribute_versions` as a Type 2 slowly changing dimension."""
    table = lake.table("asset_versions", "bucket", "id", "version_no")
    table.replace_all(
        build_attribute_versions(history).withColumn("bucket", id_bucket())
    )
    return table


def update_asset_sketches(snapshots: DataFrame, lake: Lake) -> Table:
    """Merge the ids in `snapshots` into one stored HyperLogLog sketch per UTC day.

    Adding an id is idempotent, so late and replayed batches are both safe.
    """
    table = lake.table("daily_asset_sketches", "month", "reference_date")
    # Hash first so that an empty id is counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), _SKETCH_PRECISION).alias("sketch")
    incoming = (
        drop_null_keys(snapshots)
        .groupBy(utc_date().alias("reference_date"))
        .agg(sketch)
    )
    incoming = incoming.withColumn("month", trunc("reference_date", "month"))
    combined = table.prepare(incoming.schema).unionByName(incoming)
    merged = combined.groupBy("month", "reference_date").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    table.replace_all(merged)
    return table
