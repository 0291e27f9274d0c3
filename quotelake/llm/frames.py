"""Shared DataFrame helpers for corpus operators: staging, safe broadcasts and skew-aware joins."""

import itertools
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    desc,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from quotelake.session import (
    create_scratch_folder,
    session_settings,
    get_shared_folder,
    shuffle_partitions,
)

BROADCAST_BYTES_CONF_KEY = "spark.quotelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

MAX_HOT_KEYS = 20_000
MIN_HOT_KEY_ROWS = 64

# Shuffle files are no longer needed once the result is written to shared storage.
_STAGING_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Stage = Callable[[DataFrame], DataFrame]


def materialise_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet folder, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    with session_settings(spark, _STAGING_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage until the application ends, to survive executor loss."""
    return materialise_to_parquet(df, f"{create_scratch_folder(df.sparkSession)}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function like `checkpoint_frame` whose files are deleted on context exit."""
    counter = itertools.count()
    with get_shared_folder(spark).temporary_child("corpus") as folder:
        yield lambda df: materialise_to_parquet(
            df, f"{folder.location}/{next(counter)}"
        )


def select_texts_with_hash(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `text_hash` that distinguishes texts with the same id."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the materialised `df` fits the size limit; otherwise joins shuffle it."""
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= int(max_bytes) else df


def lookup(
    rows: DataFrame, table: DataFrame, keys: list[str], weight: str
) -> DataFrame:
    """Inner-join `rows` to a narrow lookup `table` with one row per key, handling key skew.

    `weight` names the `table` column holding each key's row count. Up to `MAX_HOT_KEYS` hot keys
    use a broadcast join, so no shuffled key accounts for more than a small fraction of the rows.
    """
    hot_keys = table.filter(col(weight) >= MIN_HOT_KEY_ROWS)
    hot_keys = hot_keys.orderBy(desc(weight), *keys).limit(MAX_HOT_KEYS)
    shuffle_joined = rows.join(
        broadcast(hot_keys.select(*keys)), keys, "left_anti"
    ).join(table, keys)
    return shuffle_joined.unionByName(rows.join(broadcast(hot_keys), keys))


def long_array(values: Sequence[int]) -> Column:
    """Build a constant `array<bigint>` column from a single literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def bucket_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` <= `key` using binary search. A null key returns 0."""
    steps = [lit(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1)]
    boundary_array = long_array(boundaries)

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return aggregate(array(*steps), lit(0), advance)


def compute_range_boundaries(rows: DataFrame, key: str) -> list[int]:
    """Return `key` boundaries that split `rows` into about one even range per shuffle partition."""
    n_ranges = max(2, shuffle_partitions(rows.sparkSession))
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = rows.agg(percentile_approx(key, quantiles, 10 * n_ranges)).first()[0]
    return sorted(set(boundaries or []))
