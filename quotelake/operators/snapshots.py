"""Snapshot selection: validity filters, deduplication, and the latest row per asset or day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    rand,
    sequence,
    struct,
    xxhash64,
)

from quotelake.functions.labels import market_cap_band, price_status
from quotelake.functions.numbers import is_finite_positive, nan_to_null_sql
from quotelake.functions.times import utc_date
from quotelake.operators.slices import Slices, row_number, running_sum, total_sum
from quotelake.schemas import HISTORY_COLUMNS, SOURCE_NAME

# Sort order for an asset's rows, oldest to latest, with nulls first. The timestamp determines
# recency; the remaining columns only break ties deterministically.
_LEADING_SORT_COLUMNS = ("ingestion_timestamp", "source_file")
RECENCY_ORDER = (
    *_LEADING_SORT_COLUMNS,
    *(name for name in HISTORY_COLUMNS if name not in ("id", *_LEADING_SORT_COLUMNS)),
)

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")

_DUPLICATES_PER_CHUNK = 1_000


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark sorts NaN above all numbers."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: expr(nan_to_null_sql(f"`{name}`")) for name in double_columns}
    )


def with_ingestion_metadata(df: DataFrame) -> DataFrame:
    """Add `source` and `ingestion_date`, the UTC date of each row's timestamp."""
    return df.withColumns({"source": lit(SOURCE_NAME), "ingestion_date": utc_date()})


def with_labels(df: DataFrame) -> DataFrame:
    """Add `price_status` and `market_cap_band`. The input must not contain NaN."""
    return df.withColumns(
        {"price_status": price_status(), "market_cap_band": market_cap_band()}
    )


def drop_null_keys(history: DataFrame) -> DataFrame:
    """Drop rows with a null `id` or `ingestion_timestamp`."""
    return history.filter(isnotnull("id") & isnotnull("ingestion_timestamp"))


def select_valid_measures(history: DataFrame, *measures: str) -> DataFrame:
    """Select id, timestamp and `measures` from rows with non-null keys and finite, positive measures."""
    df = drop_null_keys(history).select("id", "ingestion_timestamp", *measures)
    for measure in measures:
        df = df.filter(is_finite_positive(measure))
    return df


def get_price_points(history: DataFrame) -> DataFrame:
    """Return the highest valid price for each asset and timestamp."""
    quotes = select_valid_measures(history, "price_usd")
    return quotes.groupBy("id", "ingestion_timestamp").agg(
        F.max("price_usd").alias("price_usd")
    )


def plan_time_slices(df: DataFrame) -> Slices:
    """Plan slices for scanning `df`, or any subset of it, per asset in timestamp order."""
    return Slices.plan(df, ["id"], ["ingestion_timestamp"])


def build_price_series(history: DataFrame) -> tuple[DataFrame, Slices]:
    """Return the rows of `get_price_points`, partitioned by time slice, and the slice plan."""
    quotes = select_valid_measures(history, "price_usd")
    slices = plan_time_slices(quotes)
    return slices.greatest_of_ties(quotes, "price_usd"), slices


def recency_order_for(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the prefix of `RECENCY_ORDER` needed to determine the latest values of `columns`.

    Later tie-breakers only order rows that are equal on `columns`, so they need not be read.
    """
    positions = [RECENCY_ORDER.index(name) for name in columns if name in RECENCY_ORDER]
    return RECENCY_ORDER[: max(positions, default=0) + 1]


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` descending with nulls last.

    Spark also applies the limit before the shuffle, so each task emits one row per key
    regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_snapshots(
    history: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return `keys` and `columns` from the latest row per key, with NaN replaced by null."""
    latest = top_row_per_key(
        replace_nan_with_null(history), keys, recency_order_for(columns)
    )
    return latest.select(*dict.fromkeys((*keys, *columns)))


def get_latest_per_day(df: DataFrame, *measures: str) -> DataFrame:
    """Return the latest `measures` per asset and UTC `reference_date`, taking the highest on ties."""
    latest = F.max(struct("ingestion_timestamp", *measures)).alias("last")
    return (
        df.groupBy("id", utc_date().alias("reference_date"))
        .agg(latest)
        .select("id", "reference_date", *(f"last.{measure}" for measure in measures))
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add `FINGERPRINT_COLUMNS`, a 128-bit hash of all columns used to compare rows."""
    # xxhash64 skips nulls, so include null flags to record which values are missing.
    hash_inputs = [part for name in df.columns for part in (isnull(name), name)]
    return df.withColumns(
        {
            hash_column: xxhash64(lit(hash_column), *hash_inputs)
            for hash_column in FINGERPRINT_COLUMNS
        }
    )


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `keys` and a `copies` count per distinct row, shuffling hashes instead of full rows."""
    grouped = with_fingerprint(replace_nan_with_null(df)).groupBy(
        *keys, *FINGERPRINT_COLUMNS
    )
    return grouped.agg(F.count("*").alias("copies")).drop(*FINGERPRINT_COLUMNS)


def with_recency_rank(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `id`, `recency` (row number per asset, 1 for the latest) and `columns`."""
    order_by = recency_order_for(columns)
    df = replace_nan_with_null(history).select("id", *order_by)
    slices = Slices.plan(df, ["id"], order_by)
    if slices.heavy_ties:
        numbered = _with_salted_row_number(df, order_by)
    else:
        numbered = slices.scan(df, _all=total_sum(lit(1)), _place=row_number())
    return numbered.select(
        "id", (col("_all") - col("_place") + 1).alias("recency"), *columns
    )


def _with_salted_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the row number (`_place`) and row count (`_all`) per id for heavily duplicated data.

    Range boundaries cannot split exact duplicates, so duplicates are counted and shuffled as
    bounded chunks. Each chunk's fractional offset (`_share`) is a salt the boundaries can split on.
    """
    slices = Slices.plan(
        df.withColumn("_share", rand(1)), ["id"], [*order_by, "_share"]
    )
    count, start = col("count"), col("_start")
    chunk_starts = sequence(
        lit(0).cast("bigint"), count - 1, lit(_DUPLICATES_PER_CHUNK)
    )
    chunks = (
        df.groupBy("id", *order_by)
        .count()
        .withColumn("_start", explode(chunk_starts))
        .withColumn("_share", start / count)
        .withColumn("_copies", least(count - start, lit(_DUPLICATES_PER_CHUNK)))
    )
    chunk_totals = slices.scan(
        chunks, _all=total_sum("_copies"), _last=running_sum("_copies")
    )
    return chunk_totals.withColumn(
        "_place", explode(expr("sequence(_last - _copies + 1, _last)"))
    )
