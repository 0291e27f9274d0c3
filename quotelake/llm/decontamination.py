"""Benchmark decontamination: find and drop training documents that contain benchmark text.

Each task splits its input partition into shards of a few megabytes, so no text is shuffled.
It builds a word-level suffix array per shard and binary-searches it for every suffix of every
benchmark item. Words are compared exactly, not by hash.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match
requires `window` consecutive words, or the entire item if it is shorter. Items and documents with
no words never match, and duplicate rows of either count once. Different texts with the same
`doc_id`, or a null one, are evaluated separately.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from quotelake.llm.arrays import rebatch_by_bytes, expand_run_lengths
from quotelake.llm.frames import (
    broadcast_if_small,
    checkpoint_frame,
    select_texts_with_hash,
)
from quotelake.llm.suffix_arrays import SuffixArray
from quotelake.llm.words import ASCII_NON_ALPHANUMERIC, Words

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_MATCH_SCHEMA = """
    doc_id bigint, text_hash bigint, n_words bigint,
    item_id string, item_start bigint, doc_start bigint, length bigint"""


def find_verbatim_matches(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all maximal matches between documents and benchmark `items` (`item_id`, `text`).

    `doc_start` and `item_start` are zero-based word offsets, `length` is in words, and `item_id`
    is cast to string. Each document also gets one row with these four columns null. Items are
    broadcast in blocks of about `block_bytes`, and the corpus is scanned once per block.
    """
    if window < 1:
        raise ValueError("a window needs a word at least")
    items = items.select(col("item_id").cast("string"), "text").distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)
    block_matches = []
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        search = partial(_search_suffix_array, _Suffixes.of(block.toArrow(), window))
        block_matches.append(
            checkpoint_frame(
                select_texts_with_hash(docs).mapInArrow(search, _MATCH_SCHEMA)
            )
        )
    return reduce(lambda acc, df: acc.union(df), block_matches).distinct()


def build_contamination_report(matches: DataFrame) -> DataFrame:
    """Aggregate matches per document into `n_words`, `n_hit`, `longest_match` and `item_ids`.

    `n_hit` is the number of words covered by any match. `item_ids` is sorted lexicographically.
    Items with a null id contribute to `n_hit` but are not listed.
    """
    doc_keys = ("doc_id", "text_hash", "n_words")
    match_end = col("doc_start") + col("length")
    doc_window = Window.partitionBy(*doc_keys).orderBy("doc_start")
    prev_max_end = F.max(match_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = greatest(
        match_end - greatest("doc_start", prev_max_end), lit(0)
    )
    return (
        matches.withColumn("fresh_words", newly_covered_words)
        .groupBy(*doc_keys)
        .agg(
            F.sum("fresh_words").alias("n_hit"),
            coalesce(F.max("length"), lit(0)).alias("longest_match"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
        .drop("text_hash")
    )


def get_longest_matches(matches: DataFrame) -> DataFrame:
    """Return each leaked item's longest match, breaking ties by lowest `doc_id`, then offset."""
    match = struct("length", "doc_id", "doc_start", "item_start")
    return (
        matches.filter("length IS NOT NULL")
        .groupBy("item_id")
        .agg(min_by(match, struct(-col("length"), match)).alias("longest"))
        .select("item_id", "longest.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged. Null and empty texts are kept."""
    matches = find_verbatim_matches(docs, items, window).filter("length IS NOT NULL")
    contaminated = broadcast_if_small(
        checkpoint_frame(matches.select("doc_id", "text_hash").distinct()), 48
    )
    same_text = xxhash64(docs["text"]) == contaminated["text_hash"]
    return docs.join(
        contaminated,
        docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & same_text,
        "left_anti",
    )


@dataclass(frozen=True)
class _Numbered:
    """Texts encoded as `vocabulary` indices, each followed by a unique, larger sentinel id."""

    vocabulary: pa.Array
    tokens: np.ndarray
    first_token: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Numbered":
        words = Words.split(texts, ASCII_NON_ALPHANUMERIC, lower=True)
        encoded = words.encoded()
        text_idx = np.arange(len(texts))
        sentinels = len(encoded.dictionary) + text_idx
        tokens = np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels)
        return cls(
            encoded.dictionary, tokens, words.bounds[:-1] + text_idx, words.counts
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to its text index and its word offset within that text."""
        text_idx = np.searchsorted(self.first_token, positions, "right") - 1
        return text_idx, positions - self.first_token[text_idx]


@dataclass(frozen=True)
class _Suffixes:
    """An item block's suffixes that are long enough to match, with their minimum match lengths."""

    item_ids: pa.Array
    items: _Numbered
    starts: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Suffixes":
        items = _Numbered.of(block["text"].combine_chunks())
        min_lengths = np.clip(items.n_words, 1, window)
        item_idx, offsets = expand_run_lengths(items.n_words - min_lengths + 1)
        starts = items.first_token[item_idx] + offsets
        return cls(
            block["item_id"].combine_chunks(), items, starts, min_lengths[item_idx]
        )

    def in_numbers_of(
        self, shard: _Numbered
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Re-encode tokens with `shard`'s vocabulary, pruning suffixes that need words it lacks."""
        shard_token_ids = (
            pc.index_in(self.items.vocabulary, shard.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        query = np.append(shard_token_ids, np.full(len(self.item_ids), -1))[
            self.items.tokens
        ]
        oov_positions = np.flatnonzero(query < 0)
        can_match = (
            oov_positions[np.searchsorted(oov_positions, self.starts)]
            >= self.starts + self.least
        )
        return query, self.starts[can_match], self.least[can_match]


def _search_suffix_array(
    suffixes: _Suffixes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = [
        "doc_id",
        "text_hash",
        "n_words",
        "item_id",
        "item_start",
        "doc_start",
        "length",
    ]
    for batch in rebatch_by_bytes(batches):
        shard = _Numbered.of(batch["text"])
        doc_columns = [batch["doc_id"], batch["text_hash"], pa.array(shard.n_words)]
        null_columns = [
            pa.nulls(len(batch), pa.string()),
            *[pa.nulls(len(batch), pa.int64())] * 3,
        ]
        yield pa.record_batch([*doc_columns, *null_columns], names)
        suffix_array = SuffixArray(shard.tokens)
        for query_pos, shard_pos, length in suffix_array.maximal_matches(
            *suffixes.in_numbers_of(shard)
        ):
            item_idx, item_start = suffixes.items.locate(query_pos)
            doc_idx, doc_start = shard.locate(shard_pos)
            match_columns = [
                suffixes.item_ids.take(item_idx),
                item_start,
                doc_start,
                length,
            ]
            yield pa.record_batch(
                [*(column.take(doc_idx) for column in doc_columns), *match_columns],
                names,
            )
