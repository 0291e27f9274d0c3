"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Group documents with identical shingle sets into classes, keeping one representative each.
2. Prune sets whose leading sketch blocks are nearly all unique in the corpus, as they cannot
   match. This eliminates most documents without shuffling their shingles.
3. Assign each remaining set to one bucket for each of its rarest blocks. Similar sets share one.
4. Filter pairs in a bucket by the Hamming distance of their bit sketches, then verify exactly.

There are no false negatives. Shingles are identified by 64-bit hashes.

Rows with the same `doc_id` are one document; if their texts differ, the text with the largest
hash is used. Rows with a null id and texts with no words never match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from quotelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    to_hash_list_array,
)
from quotelake.llm.frames import (
    Stage,
    broadcast_if_small,
    lookup,
    checkpoint_frame,
    select_texts_with_hash,
    unique_column_name,
    workspace,
)
from quotelake.llm.parity_sketches import SKETCH_LONGS, Blocks, ShingleSets
from quotelake.operators.components import find_component_roots
from quotelake.operators.joins import with_group_aggregate
from quotelake.session import shuffle_partitions

# Approximate sets per tile side. Buckets are compared in tiles to spread the work across tasks.
TILE_SETS = 1024

_SUMMARY_COLUMNS = """
    doc_id bigint, text_hash bigint, n_shingles bigint, digest binary,
    n_probes bigint, margin bigint, probes array<bigint>"""
_SET_COLUMNS = """
    id bigint, size bigint, sketch array<bigint>, shingles array<bigint>,
    entries array<struct<band: bigint, reach: bigint, keys: array<bigint>>>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and threshold. Documents match at a Jaccard similarity of `percent` or more.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Low thresholds are still exact but prune less.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and percent must be from 1 to 100"
            )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-class mapping.

    Pairs are edges between classes: (`id_a` < `id_b`, `jaccard`). The mapping is (`doc_id`,
    `n_shingles`, `class_id`), where `class_id` is the smallest id with the same shingle set.
    """
    with workspace(docs.sparkSession) as stage:
        classes, sets = _group_by_shingle_set(docs, similarity, stage)
        members = stage(_assign_buckets(sets, stage)).withColumn("label", col("id"))
        edges = _find_cross_component_edges(members, sets, similarity, stage).select(
            least("id", "other").alias("id_a"),
            greatest("id", "other").alias("id_b"),
            "jaccard",
        )
        return checkpoint_frame(edges), classes.select(
            "doc_id", "n_shingles", "class_id"
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (smallest id in its connected component),
    `class_id` (smallest id with the same shingle set) and `n_rows` (row count for its id).

    To avoid enumerating all pairs in a cluster, each set is first compared only with its bucket
    hubs, and then only with sets it is not already connected to through a hub.
    """
    with workspace(docs.sparkSession) as stage:
        classes, sets = _group_by_shingle_set(docs, similarity, stage)
        hub_pairs = stage(
            _pair_with_bucket_hubs(stage(_assign_buckets(sets, stage)), stage)
        )
        hub_candidates = hub_pairs.groupBy("id", "other").agg(
            F.max("centrality").alias("centrality")
        )
        hub_edges = stage(
            _verify_candidate_pairs(stage(hub_candidates), sets, similarity)
        )
        labels = hub_edges.groupBy("id").agg(
            max_by("other", struct("centrality", "other")).alias("label")
        )
        members = (
            hub_pairs.filter("members > 2")
            .join(labels, "id", "left")
            .select("key", "id", coalesce("label", "id").alias("label"))
        )
        cross_edges = _find_cross_component_edges(
            stage(members), sets, similarity, stage
        )
        edges = hub_edges.select("id", "other").union(cross_edges.select("id", "other"))
        roots = find_component_roots(edges).withColumnRenamed("node", "doc_id")
    with_roots = classes.join(roots, "doc_id", "left")
    root_id = coalesce("root", "doc_id")
    clusters = with_group_aggregate(
        with_roots, ["class_id"], "component_id", F.min, root_id, "doc_id"
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "class_id", "n_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster, choosing the smallest id. All null-id rows are kept."""
    clusters = cluster_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    duplicates = checkpoint_frame(
        clusters.filter("component_id != doc_id OR n_rows > 1")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), 16)
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicates, "left_anti")
    repeated_roots = duplicates.filter("component_id = doc_id")
    if repeated_roots.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "place")
    row_json = to_json(struct("*"))
    dedup_window = Window.partitionBy("doc_id").orderBy(
        desc(xxhash64("text")), row_json
    )
    ranked = filter_by_ids(repeated_roots, "left_semi").withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


def _group_by_shingle_set(
    docs: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class, and the shingle sets of representatives that may match."""
    texts = select_texts_with_hash(docs)
    summaries = stage(
        texts.mapInArrow(partial(_summarise_shingle_sets, similarity), _SUMMARY_COLUMNS)
    )
    doc_stats = summaries.groupBy("doc_id").agg(
        max_by("n_shingles", "text_hash").alias("n_shingles"),
        max_by("digest", "text_hash").alias("digest"),
        count("*").alias("n_rows"),
        (F.sum("n_probes") - F.min("margin")).alias("may_be_unique"),
    )
    classes = with_group_aggregate(
        doc_stats, ["digest"], "class_id", F.min, "doc_id", "doc_id"
    )
    is_unmatchable = expr("n_shingles = 0 OR doc_id IS NULL")
    class_id = when(is_unmatchable, col("doc_id")).otherwise(col("class_id"))
    classes = checkpoint_frame(classes.withColumn("class_id", class_id).drop("digest"))

    duplicate_ids = broadcast_if_small(
        classes.filter("class_id != doc_id").select("doc_id"), 16
    )
    unique_probe_counts = (
        summaries.join(duplicate_ids, "doc_id", "left_anti")
        .select("doc_id", explode("probes").alias("key"))
        .groupBy("key")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .count()
    )
    candidates = (
        classes.filter("class_id = doc_id")
        .join(unique_probe_counts, "doc_id", "left")
        .filter(coalesce("count", lit(0)) <= col("may_be_unique"))
    )
    sets = (
        texts.join(
            broadcast_if_small(stage(candidates.select("doc_id")), 16),
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(max_by("text", "text_hash").alias("text"))
        .mapInArrow(partial(_sketch_shingle_sets, similarity), _SET_COLUMNS)
    )
    return classes, stage(sets)


def _assign_buckets(sets: DataFrame, stage: Stage) -> DataFrame:
    """Bucket each set by its `reach + 1` rarest blocks per band, omitting blocks unique to it.

    This excludes the frequent blocks produced by boilerplate. `centrality` is the average number
    of sets that share each of a set's blocks; among near duplicates, the original scores highest.
    """
    blocks = sets.select("id", inline("entries")).select(
        "id",
        "band",
        "reach",
        size("keys").alias("blocks"),
        explode("keys").alias("key"),
    )
    shared_blocks = stage(
        blocks.groupBy("key").agg(count("*").alias("holders")).filter("holders > 1")
    )
    band_window = Window.partitionBy("id", "band").orderBy(desc("holders"), "key")
    full_band_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lookup(blocks, shared_blocks, ["key"], "holders")
        .select(
            "key",
            "id",
            (F.sum("holders").over(full_band_window) / col("blocks")).alias(
                "centrality"
            ),
            (col("blocks") - row_number().over(band_window) <= col("reach")).alias(
                "is_rare"
            ),
        )
        .filter("is_rare")
        .drop("is_rare")
    )


def _pair_with_bucket_hubs(members: DataFrame, stage: Stage) -> DataFrame:
    """Pair each bucket member with the hub (the most central member), returned as `other`."""
    hubs = members.groupBy("key").agg(
        count("*").alias("members"),
        F.max(struct("centrality", col("id").alias("other"))).alias("hub"),
    )
    hubs = stage(hubs.filter("members > 1").select("key", "members", "hub.*"))
    return lookup(members.select("key", "id"), hubs, ["key"], "members").filter(
        "id != other"
    )


def _find_cross_component_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return the edges between members of the same bucket that have different labels.

    Every such pair includes a member without the bucket's most common label (`is_stray`). The cost
    is the number of those members times the bucket size, so zero for an already connected bucket.
    """
    buckets = (
        members.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("members"),
            F.max(struct("count", "label")).alias("core"),
        )
        .filter("core.count < members")
        .select(
            "key",
            "members",
            col("core.label").alias("core_label"),
            ceil(expr("members - core.count") / TILE_SETS).alias("tile_rows"),
            ceil(col("members") / TILE_SETS).alias("tile_columns"),
        )
    )
    mixed_members = lookup(
        members.select("key", "id", "label"), stage(buckets), ["key"], "members"
    )
    mixed_members = stage(mixed_members.join(sets.select("id", "size", "sketch"), "id"))
    mixed_members = mixed_members.withColumn("is_stray", expr("label != core_label"))

    def assign_tiles(alias: str, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return mixed_members.select(
            "key",
            pmod(xxhash64("id"), col(hashed_axis)).alias(hashed_axis),
            explode(sequence(lit(0), col(replicated_axis) - 1)).alias(replicated_axis),
            struct("id", "label", "is_stray", "size", "sketch").alias(alias),
        )

    candidates = (
        assign_tiles("a", "tile_rows", "tile_columns")
        .filter("a.is_stray")
        .join(
            assign_tiles("b", "tile_columns", "tile_rows"),
            ["key", "tile_rows", "tile_columns"],
        )
        .filter(
            expr("NOT b.is_stray OR a.label < b.label")
            & _passes_sketch_filter(similarity)
        )
        .select(
            greatest("a.id", "b.id").alias("id"), least("a.id", "b.id").alias("other")
        )
    )
    return _verify_candidate_pairs(stage(candidates.distinct()), sets, similarity)


def _passes_sketch_filter(similarity: SimilarityConfig) -> Column:
    """Check whether sets `a` and `b` could meet the threshold, given their sizes and sketches."""
    hamming = " + ".join(
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH_LONGS)
    )
    max_distance = (
        f"(a.size + b.size) * {100 - similarity.percent} DIV {100 + similarity.percent}"
    )
    return expr(
        f"abs(a.size - b.size) <= {max_distance} AND {hamming} <= {max_distance}"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return matching `pairs` (`id`, `other`) with their `jaccard`. The join is salted by `id`."""

    def select_join_side(alias: str, join_key: str) -> DataFrame:
        return sets.select(
            col("id").alias(join_key), struct("size", "sketch", "shingles").alias(alias)
        )

    n_salts = shuffle_partitions(pairs.sparkSession)
    salted = pairs.withColumn("salt", pmod(xxhash64("id"), lit(n_salts)))
    other_sets = (
        salted.select("other", "salt")
        .distinct()
        .join(select_join_side("b", "other"), "other")
    )
    overlap = size(array_intersect("a.shingles", "b.shingles")).cast("long")
    total_size = expr("a.size + b.size")
    meets_threshold = (
        overlap * (100 + similarity.percent) >= total_size * similarity.percent
    )
    return (
        salted.join(other_sets, ["other", "salt"])
        .join(select_join_side("a", "id"), "id")
        .filter(_passes_sketch_filter(similarity) & meets_threshold)
        .select(*pairs.columns, (overlap / (total_size - overlap)).alias("jaccard"))
    )


def _summarise_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, digest and probes (leading blocks). A match shares `margin` probes."""
    for batch in rebatch_by_bytes(batches):
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        blocks = Blocks.of(sets, similarity.percent)
        prefix_lengths = blocks.reach + blocks.margin
        n_probes = np.bincount(blocks.owner, prefix_lengths, len(batch)).astype(
            np.int64
        )
        margin = n_probes + 1
        np.minimum.at(margin, blocks.owner, blocks.margin)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sets.sizes,
                "digest": to_binary_array(
                    sets.digests(), 16 * np.arange(len(batch) + 1)
                ),
                "n_probes": n_probes,
                "margin": margin,
                "probes": to_hash_list_array(blocks.leading(prefix_lengths), n_probes),
            }
        )


def _sketch_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set with its bit sketch and blocks, padding with empty blocks only if needed."""
    for batch in rebatch_by_bytes(batches):
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        blocks = Blocks.of(sets, similarity.percent)
        prefix_lengths = np.maximum(blocks.filled, blocks.reach + 1)
        entries = pa.StructArray.from_arrays(
            [
                blocks.band,
                blocks.reach,
                to_hash_list_array(blocks.leading(prefix_lengths), prefix_lengths),
            ],
            ["band", "reach", "keys"],
        )
        entry_offsets = lengths_to_offsets(
            np.bincount(blocks.owner, minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "size": sets.sizes,
                "sketch": to_hash_list_array(
                    sets.bit_sketches(), np.full(len(batch), SKETCH_LONGS)
                ),
                "shingles": to_hash_list_array(sets.hashes, sets.sizes),
                "entries": pa.ListArray.from_arrays(
                    entry_offsets.astype(np.int32), entries
                ),
            }
        )
