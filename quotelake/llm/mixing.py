"""Mix sources by temperature sampling, using only DataFrame operations.

A source with fraction p of all tokens gets a weight proportional to p ** exponent: 1 keeps the
natural distribution, and 0 is uniform. The exponent is lowered until the weights reach the target
entropy, or until the smallest source would exceed the epoch limit.

To sample at these weights, each source is hash-partitioned into blocks. Each epoch iterates over
the blocks in a different seeded order until the source's token quota is exhausted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from quotelake.llm.frames import (
    broadcast_if_small,
    checkpoint_frame,
    unique_column_name,
    workspace,
)
from quotelake.operators.joins import null_safe_join

# A single aggregation evaluates every possible midpoint for this many bisection steps.
_BISECTIONS_PER_PASS = 4
_SEARCH_PASSES = 6


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for source mixing.

    `target_entropy` is a fraction of the entropy of uniform weights. No document is sampled more
    than `max_epochs` times, rounded up. The token budget is `budget_share` times the corpus size.
    """

    target_entropy: float = 1.0
    max_epochs: float = 4.0
    budget_share: float = 1.0
    blocks_per_source: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs")
        if not 0 <= self.target_entropy <= 1 or self.blocks_per_source < 1:
            raise ValueError(
                "target_entropy must be from 0 to 1, and there must be a block"
            )


def word_count() -> Column:
    """Count the whitespace-separated words in `text`. Used as the default token count."""
    return regexp_count("text", lit(r"\S+"))


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add `exponent`, `weight` and `quota` to `sources` (one row each, with positive `tokens`).

    Only aggregates are collected to the driver, so this scales to any number of sources.
    """
    n_sources, total_tokens, min_tokens = sources.agg(
        count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    share = col("tokens") / (total_tokens or 1)
    exponent = (
        _find_sampling_exponent(
            sources, share, min_tokens / total_tokens, n_sources, config
        )
        if n_sources > 1
        else 1.0
    )
    weight = share**exponent / (sources.agg(F.sum(share**exponent)).first()[0] or 1.0)
    target_tokens = F.round(weight * (config.budget_share * (total_tokens or 0))).cast(
        "long"
    )
    quota = least(target_tokens, floor(col("tokens") * config.max_epochs))
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return a row for each time a document is sampled, with `epoch`, `source_weight` and `progress`.

    Sorting by `progress` (0 to 1) interleaves the sources by weight. No source exceeds its quota
    or falls short of it by a whole document, and the sample counts of its documents differ by
    at most one. `tokens` defaults to `word_count()`.

    A null `source` is treated as a regular source. Documents with no tokens are dropped. Rows with
    the same id and text, including nulls, are sampled together as one document.
    """
    tokens = word_count() if tokens is None else tokens
    sample_hash = xxhash64(lit(config.seed), "doc_id", "text")
    block = pmod(sample_hash, lit(config.blocks_per_source))
    with workspace(docs.sparkSession) as stage:
        doc_sizes = docs.select(
            "source",
            block.alias("block"),
            sample_hash.alias("draw"),
            tokens.alias("tokens"),
        )
        doc_sizes = stage(doc_sizes).filter("tokens > 0")
        blocks = stage(
            doc_sizes.groupBy("source", "block").agg(
                F.sum("tokens").alias("block_tokens")
            )
        )
        sources = stage(
            blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens"))
        )
        allocations = stage(
            _allocate_epoch_blocks(
                blocks, compute_source_weights(sources, config), config.seed
            )
        )
        allocations = checkpoint_frame(_with_sampling_cutoff(allocations, doc_sizes))

    allocation_col = unique_column_name(docs, "visit")
    plan = broadcast_if_small(allocations, _allocation_row_bytes()).select(
        struct("*").alias(allocation_col)
    )
    allocation = col(allocation_col)
    same_block = col("source").eqNullSafe(allocation["source"]) & (
        block == allocation["block"]
    )
    return (
        docs.filter(tokens > 0)
        .join(plan, same_block & (sample_hash <= allocation["last_draw"]))
        .withColumns(
            {name: allocation[name] for name in ("epoch", "source_weight", "progress")}
        )
        .drop(allocation_col)
    )


def _find_sampling_exponent(
    sources: DataFrame,
    share: Column,
    min_share: float,
    n_sources: int,
    config: MixtureConfig,
) -> float:
    """Find the exponent by bisection. Lowering it raises entropy and the smallest source's epochs."""
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_SEARCH_PASSES):
        candidates = [low + (high - low) * step / steps for step in range(steps + 1)]
        raw_weight = F.pow("share", "exponent")
        sums = (
            sources.select(
                share.alias("share"), explode(lit(candidates)).alias("exponent")
            )
            .groupBy("exponent")
            .agg(F.sum(raw_weight), F.sum(raw_weight * log("share")))
        )
        feasible_exponents = [high]
        for exponent, norm, log_moment in sums.collect():
            entropy = (math.log(norm) - exponent * log_moment / norm) / math.log(
                n_sources
            )
            epochs = config.budget_share * min_share ** (exponent - 1) / norm
            if (
                round(entropy, 12) <= config.target_entropy
                and epochs <= config.max_epochs
            ):
                feasible_exponents.append(exponent)
        high = min(feasible_exponents)
        if high == low:
            break
        low = candidates[candidates.index(high) - 1]
    return high


def _allocate_epoch_blocks(
    blocks: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Return the blocks sampled in each epoch, with the quota remaining before each as `room`."""
    epochs = sequence(lit(0), expr("CAST((quota - 1) DIV tokens AS int)"))
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    used_tokens = expr("epoch * tokens - block_tokens") + F.sum("block_tokens").over(
        epoch_window
    )
    return (
        null_safe_join(blocks, weights.filter("quota > 0"), ["source"], "inner")
        .withColumn("epoch", explode(epochs))
        .withColumn("room", col("quota") - used_tokens)
        .filter("room > 0")
        .select(
            "source",
            "block",
            "epoch",
            "room",
            expr("room >= block_tokens").alias("is_whole"),
            col("weight").alias("source_weight"),
            expr("1 - (room - least(room, block_tokens) / 2) / quota").alias(
                "progress"
            ),
        )
    )


def _allocation_row_bytes() -> Column:
    return 96 + coalesce(octet_length(col("source").cast("string")), lit(0))


def _with_sampling_cutoff(allocations: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add a `last_draw` cutoff that trims each source's final block to its quota, in hash order.

    Duplicate rows share a `draw` hash. They are pre-aggregated so the window sees them as one row.
    """
    partial_blocks = broadcast_if_small(
        allocations.filter("NOT is_whole"), _allocation_row_bytes()
    )
    block_window = Window.partitionBy("source", "block").orderBy("draw")
    truncated_blocks = (
        null_safe_join(doc_sizes, partial_blocks, ["source", "block"], "inner")
        .groupBy(*allocations.columns, "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("taken", F.sum("tokens").over(block_window))
        .filter("taken <= room")
        .groupBy(*allocations.columns)
        .agg(F.max("draw").alias("last_draw"))
    )
    full_blocks = allocations.filter("is_whole").withColumn("last_draw", lit(2**63 - 1))
    return full_blocks.unionByName(truncated_blocks).drop("room", "is_whole")
