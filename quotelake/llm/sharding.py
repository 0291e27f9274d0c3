"""Byte-balanced sharding by histogram sort, using only DataFrame operations.

No sampling is used. Each pass over a narrow table of keys and sizes counts the exact bytes below a
set of probe keys, and the next pass probes only the ranges in which a splitter is still too far
from its target. Once all splitters have converged, the rows are shuffled once.
"""

import bisect
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from quotelake.llm.frames import long_array, bucket_index, unique_column_name, workspace
from quotelake.session import shuffle_partitions

ROW_OVERHEAD_BYTES = 16

_TIE_BITS = 23
_MAX_PROBES_PER_RANGE = 256
_PROBES_PER_PASS = 1 << 20


@dataclass(frozen=True)
class Splitter:
    """A partition boundary with the exact byte and row counts strictly below `key`."""

    key: int
    bytes_below: int
    rows_below: int


_Range = tuple[Splitter, Splitter]


def stored_size() -> Column:
    """Return a document's size: the UTF-8 bytes of its text (0 if null) plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `shard` and its consecutive `slot` in that shard, both zero-based.

    Shards are ranges of the integer `key`, with null treated as 0. The default key is a hash of
    the text followed by a hash of the id. It randomizes the corpus order and keeps equal texts in
    one shard, unless that would skew the shards more than the largest single row can.

    Each shard is within `tolerance` of the mean size, or within the largest row's size if that
    is greater. The exception is rows with equal keys, such as duplicates, which stay together
    and are ordered by id. With few rows, some shards are empty.

    The result is partitioned and sorted by shard and slot, ready for `write.partitionBy("shard")`.
    With more shuffle partitions than shards, each shard is split across several tasks.
    """
    if n_shards < 1:
        raise ValueError("there must be a shard at least")
    tie_bits = _TIE_BITS if key is None else 0
    key = _content_key() if key is None else coalesce(key.cast("long"), lit(0))
    size = stored_size() if size is None else greatest(size.cast("long"), lit(1))
    parts_per_shard = math.ceil(shuffle_partitions(docs.sparkSession) / n_shards)
    with workspace(docs.sparkSession) as stage:
        sizes = stage(docs.select(key.alias("key"), size.alias("size")))
        splitters = find_splitters(
            sizes, n_shards * parts_per_shard, tolerance / n_shards / 2, tie_bits
        )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % parts_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    boundaries = [splitter.key for splitter in splitters if splitter.key < 2**63]
    sort_col = unique_column_name(docs, "sort_key")
    partition_col = unique_column_name(docs, "part")
    row_idx = (
        row_number().over(Window.partitionBy(partition_col).orderBy(sort_col, "doc_id"))
        - 1
    )
    return (
        docs.drop("shard", "slot")
        .withColumn(sort_col, key)
        .withColumn(partition_col, bucket_index(col(sort_col), boundaries))
        .repartitionById(n_shards * parts_per_shard, partition_col)
        .withColumn("shard", floor(col(partition_col) / parts_per_shard).cast("int"))
        .withColumn("slot", long_array(slot_offsets)[col(partition_col)] + row_idx)
        .drop(sort_col, partition_col)
    )


def find_splitters(
    sizes: DataFrame, n_partitions: int, relative_error: float, tie_bits: int = 0
) -> list[Splitter]:
    """Find the splitters that divide `sizes` (`key`, positive `size`) into `n_partitions`.

    A splitter may miss its target by `relative_error` times the total bytes. Keys that differ only
    in their low `tie_bits` bits are separated only if it would otherwise miss by more than half
    the largest size. An empty table yields no splitters.
    """
    total_bytes, n_rows, max_size, min_key, max_key = sizes.agg(
        F.sum("size"), count("*"), F.max("size"), F.min("key"), F.max("key")
    ).first()
    if not n_rows:
        return []
    buckets = [(Splitter(min_key, 0, 0), Splitter(max_key + 1, total_bytes, n_rows))]
    targets = [total_bytes * i // n_partitions for i in range(1, n_partitions)]
    splitters: dict[int, Splitter] = {}
    while True:
        to_refine = set()
        for target in set(targets) - splitters.keys():
            bucket_idx = (
                bisect.bisect_right(
                    buckets, target, key=lambda bucket: bucket[0].bytes_below
                )
                - 1
            )
            start, stop = buckets[bucket_idx]
            nearest = min(start, stop, key=lambda edge: abs(edge.bytes_below - target))
            is_tie = start.key >> tie_bits == (stop.key - 1) >> tie_bits
            max_error = max(relative_error * total_bytes, max_size / 2 if is_tie else 0)
            if (
                abs(nearest.bytes_below - target) <= max_error
                or stop.key - start.key == 1
            ):
                splitters[target] = nearest
            else:
                to_refine.add(bucket_idx)
        if not to_refine:
            return [splitters[target] for target in targets]
        buckets = _build_histogram(
            sizes, [buckets[bucket_idx] for bucket_idx in sorted(to_refine)]
        )


def _build_histogram(sizes: DataFrame, ranges: list[_Range]) -> list[_Range]:
    """Split sorted ranges into equal-width buckets, each narrowed to its min and max key."""
    n_probes = min(_MAX_PROBES_PER_RANGE, max(4, _PROBES_PER_PASS // len(ranges)))
    shifts = [
        ((stop.key - start.key - 1) // n_probes).bit_length() for start, stop in ranges
    ]
    key, range_idx = col("key"), col("range")
    bucket = call_function(
        "shiftright", key, get(long_array(shifts), range_idx).cast("int")
    )
    bucket_stats = (
        sizes.withColumn(
            "range", bucket_index(key, [start.key for start, _ in ranges]) - 1
        )
        .filter(key <= get(long_array([stop.key - 1 for _, stop in ranges]), range_idx))
        .groupBy("range", bucket.alias("cell"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    cursors = [start for start, _ in ranges]
    buckets = []
    for parent, _, min_key, max_key, n_bytes, n_rows in sorted(bucket_stats.collect()):
        start = Splitter(
            min_key, cursors[parent].bytes_below, cursors[parent].rows_below
        )
        cursors[parent] = Splitter(
            max_key + 1, start.bytes_below + n_bytes, start.rows_below + n_rows
        )
        buckets.append((start, cursors[parent]))
    return buckets


def _content_key() -> Column:
    text_bits = xxhash64("text").bitwiseAND(-(1 << _TIE_BITS))
    return text_bits.bitwiseOR(xxhash64("doc_id").bitwiseAND((1 << _TIE_BITS) - 1))
