"""64-bit SimHash fingerprints and an exact Hamming-radius search, using only DataFrame operations.

The search follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    forall,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from quotelake.llm.frames import (
    long_array,
    lookup,
    checkpoint_frame,
    unique_column_name,
    workspace,
)

BITS = 64

# Approximate fingerprints per tile side. Tiling spreads a bucket's comparisons across tasks.
TILE_FINGERPRINTS = 512

_LANE = 32
_LANE_MASK = (1 << _LANE) - 1


def length_weight(term: Column) -> Column:
    """Weight a term by its length as a proxy for rarity. Unlike IDF, this is corpus-independent."""
    return least(octet_length(term), lit(12))


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    weight: Callable[[Column], Column] = length_weight,
) -> DataFrame:
    """Return the `keys` and the SimHash `fingerprint` of each document.

    Each distinct lowercased word adds its weight to the bits that are set in its hash and
    subtracts it from the others. A bit is set only if its total is positive, so a text without
    words gets 0. Weights must be non-negative integers that sum to less than 2 ** 31 per text.

    Duplicate rows yield one row. Different texts with the same keys, null included, yield one each.
    """
    names = ("text_hash", "term", "bits", "votes")
    text_hash_col, term_col, term_hash_col, weight_col = (
        unique_column_name(docs, name) for name in names
    )
    words = split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    terms = docs.select(
        *keys,
        xxhash64("text").alias(text_hash_col),
        array_distinct(words).alias(term_col),
    ).withColumn(term_col, explode_outer(term_col))
    term_weight = (
        when(col(term_col) != "", weight(col(term_col))).otherwise(0).cast("long")
    )
    # Each sum accumulates the weights for two bits, one in each 32-bit half of a long.
    lanes = [
        f"sum((shiftright({term_hash_col}, {bit}) & {1 << _LANE | 1}) * {weight_col})"
        for bit in range(_LANE)
    ]
    bit_weights = [f"({lane} & {_LANE_MASK})" for lane in lanes]
    bit_weights += [f"shiftright({lane}, {_LANE})" for lane in lanes]
    fingerprint = " | ".join(
        f"if(2 * {bit_weight} > sum({weight_col}), shiftleft(1L, {bit}), 0L)"
        for bit, bit_weight in enumerate(bit_weights)
    )
    return (
        terms.withColumns({term_hash_col: xxhash64(term_col), weight_col: term_weight})
        .groupBy(*keys, text_hash_col)
        .agg(expr(fingerprint).alias("fingerprint"))
        .drop(text_hash_col)
    )


def hamming_distance(one: Column, other: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - hamming_distance(one, other) / BITS


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return each distinct `fingerprint` with others within `radius` bits, and those `neighbours`.

    The bits are split into `blocks`, of which at most `radius` differ between neighbours. Each
    combination of `blocks - radius` blocks keys one table, and a neighbour is reported only by the
    first table that matches it. More blocks mean more tables with smaller buckets. Nulls are
    ignored.
    """
    masks = _table_masks(radius, blocks)
    bucket_keys = ["table", "key"]
    fingerprint = col("fingerprint")
    with workspace(fingerprints.sparkSession) as stage:
        distinct = stage(fingerprints.select("fingerprint").dropna().distinct())
        entries = distinct.select(
            "fingerprint", posexplode(long_array(masks)).alias("table", "mask")
        )
        entries = entries.select(
            "fingerprint", "table", fingerprint.bitwiseAND(col("mask")).alias("key")
        )
        shared_buckets = stage(
            entries.groupBy(*bucket_keys).count().filter("count > 1")
        )
        members = stage(lookup(entries, shared_buckets, bucket_keys, "count"))

        n_tiles = ceil(col("count") / TILE_FINGERPRINTS)
        tile_id = pmod(xxhash64(fingerprint), n_tiles)
        all_tiles = sequence(lit(0), n_tiles - 1)
        probes = members.select(
            *bucket_keys,
            "fingerprint",
            tile_id.alias("row"),
            explode(all_tiles).alias("column"),
        )
        candidates = (
            members.groupBy(*bucket_keys, "count", tile_id.alias("column"))
            .agg(collect_list("fingerprint").alias("others"))
            .withColumn("row", explode(all_tiles))
        )
        earlier_masks = F.slice(long_array(masks), 1, col("table"))

        def is_new_neighbour(candidate: Column) -> Column:
            diff_bits = fingerprint.bitwiseXOR(candidate)
            is_first_match = forall(
                earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) != 0
            )
            return (bit_count(diff_bits) <= radius) & (diff_bits != 0) & is_first_match

        return checkpoint_frame(
            probes.join(candidates, [*bucket_keys, "row", "column"])
            .select("fingerprint", F.filter("others", is_new_neighbour).alias("found"))
            .groupBy("fingerprint")
            .agg(sort_array(flatten(collect_list("found"))).alias("neighbours"))
            .filter(size("neighbours") > 0)
        )


def with_neighbour_counts(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add exact and near-duplicate counts to a materialized table of non-null fingerprints.

    `n_equal` counts the other rows with the same fingerprint, and `n_near` the other distinct
    fingerprints within `radius`.
    """
    neighbours = find_near_fingerprints(fingerprints, radius, blocks)
    counts = (
        fingerprints.groupBy("fingerprint")
        .count()
        .join(neighbours, "fingerprint", "left")
    )
    counts = counts.select(
        "fingerprint",
        (col("count") - 1).alias("n_equal"),
        coalesce(array_size("neighbours"), lit(0)).cast("long").alias("n_near"),
    )
    return lookup(
        fingerprints.drop("n_equal", "n_near"),
        checkpoint_frame(counts),
        ["fingerprint"],
        "n_equal",
    )


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bit mask that selects each table's key, as a signed long."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"the radius must be below the number of blocks, at most {BITS}"
        )
    boundaries = [BITS * i // blocks for i in range(blocks + 1)]
    block_masks = [
        (1 << stop) - (1 << start) for start, stop in itertools.pairwise(boundaries)
    ]
    masks = map(sum, itertools.combinations(block_masks, blocks - radius))
    return [mask - (mask >> 63 << 64) for mask in masks]
