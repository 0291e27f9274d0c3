"""Substring deduplication: remove spans found in an earlier document, using seed-and-extend.

1. *Winnowing.* Each window of `min_words` words selects its minimum-hash n-gram of about half that
   length as its anchor. Equal windows select the same anchor, and adjacent ones usually do too.
2. *Seeds.* Flanking words are fetched only for anchors that occur more than once.
3. *Extension.* Seeds with the same words form one *context* (the `wording` column). Each context
   is joined with its anchor's earliest context and extended in both directions, word by word.
   Uncovered windows become anchors themselves in a second join, since they may occur in a document
   other than the earliest. These matches apply to a context's first document; in later documents
   the whole context is a duplicate.
4. Matches of `min_words` or more are merged into maximal repeated spans.

Each seed joins to one row, so a passage in n documents costs n rows. A word is in a repeated span
if and only if some window containing it also occurs in a document with a smaller `doc_id`. Words
are split on ASCII whitespace and compared by 64-bit hashes, without normalization.

Repeats within a document, or between rows with the same id, are ignored. Rows with a null id are
left unchanged and never cause removals from other rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quotelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_start_mask,
    expand_run_lengths,
    flatten_text_bytes,
    to_hash_list_array,
    splitmix64,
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
from quotelake.llm.words import WHITESPACE, Words, hash_ngrams
from quotelake.session import session_settings

MIN_WORDS = 13

# The joins fill the executor heaps, so use small batches to limit Arrow and Python memory overhead.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_DOCUMENT = ("doc_id", "text_hash")
_ANCHOR_COLUMNS = "anchor bigint, doc_id bigint, place int, recurs boolean"
_SEED_COLUMNS = """
    anchor bigint, doc_id bigint, text_hash bigint, place int,
    before array<bigint>, after array<bigint>"""


def find_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return maximal repeated spans: `doc_id`, `text_hash` and the word range [`start`, `stop`).

    `source_doc_id` is the smallest id of a document containing any of the span's windows.
    """
    if min_words < 1:
        raise ValueError("a repeat needs a word at least")
    anchor_words = min_words // 2 + 1
    spark = docs.sparkSession
    texts = select_texts_with_hash(docs).dropna(subset="doc_id")
    with session_settings(spark, _SMALL_BATCHES), workspace(spark) as stage:
        context_hash = xxhash64(size("before"), "before", "anchor", "after")
        seeds = stage(
            _find_seeds(texts, min_words, anchor_words, stage).withColumn(
                "wording", context_hash
            )
        )
        repeated_contexts = stage(
            _find_repeated_contexts(seeds, min_words, anchor_words, stage)
        )
        occurrences = lookup(
            seeds.select(*_DOCUMENT, "place", "wording"),
            repeated_contexts,
            ["wording"],
            "seeds",
        )
        relative_matches = expr("if(first_doc_id < doc_id, array(whole), matches)")
        matches = occurrences.select(
            *_DOCUMENT, "place", inline(relative_matches)
        ).withColumns({bound: col("place") + col(bound) for bound in ("start", "stop")})
        return checkpoint_frame(_merge_overlapping_matches(matches))


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove repeated spans from each row's `text`, and add `n_words` and `n_removed`.

    A span is removed with its trailing whitespace; everything else, including nulls, is preserved.
    Spans are detected on the original input, so each passage is kept in its first document.
    """
    spans = find_repeated_spans(docs, min_words).groupBy(*_DOCUMENT)
    spans = checkpoint_frame(
        spans.agg(sort_array(collect_list(array("start", "stop"))).alias("spans"))
    )
    match_col = unique_column_name(docs, "found")
    result_col = unique_column_name(docs, "kept")
    spans = broadcast_if_small(spans, 96 + 32 * size("spans")).select(
        struct("*").alias(match_col)
    )
    join_condition = [
        col("doc_id") == spans[match_col]["doc_id"],
        xxhash64("text") == spans[match_col]["text_hash"],
    ]
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    return (
        docs.join(spans, join_condition, "left")
        .withColumn(
            result_col, remove_spans_udf("text", flatten(col(match_col)["spans"]))
        )
        .withColumns(
            {name: col(result_col)[name] for name in ("text", "n_words", "n_removed")}
        )
        .drop(match_col, result_col)
    )


def _find_seeds(
    texts: DataFrame, min_words: int, anchor_words: int, stage: Stage
) -> DataFrame:
    """Return the occurrences of repeated anchors with their flanking words, nearest first."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, min_words, anchor_words), _ANCHOR_COLUMNS
    )
    positions = (
        anchors.withColumn("batches", count("*").over(Window.partitionBy("anchor")))
        .filter("recurs OR batches > 1")
        .groupBy("doc_id")
        .agg(collect_set("place").alias("places"))
    )
    positions = broadcast_if_small(stage(positions), 48 + 4 * size("places"))
    extract_seeds = partial(_extract_seeds, min_words, anchor_words)
    return texts.join(positions, "doc_id").mapInArrow(extract_seeds, _SEED_COLUMNS)


def _with_earliest(seeds: DataFrame, fields: list[str], stage: Stage) -> DataFrame:
    """Keep seeds whose anchor occurs in multiple documents, and add its `earliest` occurrence."""
    anchors = seeds.groupBy("anchor").agg(
        F.min(struct("doc_id", *fields)).alias("earliest"),
        F.max("doc_id").alias("latest"),
        count("*").alias("seeds"),
    )
    shared_anchors = stage(anchors.filter("earliest.doc_id < latest").drop("latest"))
    return lookup(seeds, shared_anchors, ["anchor"], "seeds")


def _flank_match_length(side: str, flank_words: int) -> Column:
    """Count the consecutive words that match the earliest seed on one side of the anchor."""
    length = lit(flank_words)
    for offset in reversed(range(flank_words)):
        is_match = get(side, offset) == get(f"earliest.{side}", offset)
        length = when(is_match, length).otherwise(offset)
    return length


def _find_repeated_contexts(
    seeds: DataFrame, min_words: int, anchor_words: int, stage: Stage
) -> DataFrame:
    """Return each context's `matches` for its first document and its `whole` match for later ones.

    Word offsets are relative to the anchor. Contexts with no duplicates or matches are dropped.
    """
    contexts = stage(
        seeds.groupBy("wording", "anchor", "before", "after").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("seeds")
        )
    )
    full_match = _match_struct(
        least("doc_id", array_min("matches.source_doc_id")), col("start"), col("stop")
    )
    span = {"start": -size("before"), "stop": anchor_words + size("after")}
    return (
        contexts.withColumns(span)
        .join(
            _find_earlier_matches(contexts, min_words, anchor_words, stage),
            "wording",
            "left",
        )
        .filter("seeds > 1 OR matches IS NOT NULL")
        .select(
            "wording",
            "seeds",
            col("doc_id").alias("first_doc_id"),
            "matches",
            full_match.alias("whole"),
        )
    )


def _find_earlier_matches(
    contexts: DataFrame, min_words: int, anchor_words: int, stage: Stage
) -> DataFrame:
    """Return each context's `matches`, if any, in documents that precede its first document."""
    flank_words = min_words - anchor_words
    extended = _with_earliest(
        contexts.drop("seeds"), ["before", "after"], stage
    ).withColumns(
        {
            "left": _flank_match_length("before", flank_words),
            "right": _flank_match_length("after", flank_words),
        }
    )
    extended_match = _match_struct(
        col("earliest.doc_id"), -col("left"), anchor_words + col("right")
    )
    extended = stage(
        extended.select(
            "wording",
            "doc_id",
            extended_match.alias("match"),
            _uncovered_windows(flank_words).alias("unreached"),
        )
    )
    windows = extended.select("wording", "doc_id", inline("unreached"))
    window_match = _match_struct(
        col("earliest.doc_id"), col("start"), col("start") + min_words
    )
    shared_windows = _with_earliest(windows, [], stage).select(
        "wording", "doc_id", window_match.alias("match")
    )
    return (
        shared_windows.unionByName(extended.drop("unreached"))
        .filter("match.source_doc_id < doc_id")
        .filter(expr("match.stop - match.start") >= min_words)
        .groupBy("wording")
        .agg(collect_list("match").alias("matches"))
    )


def _match_struct(source: Column, start: Column, stop: Column) -> Column:
    return struct(
        source.alias("source_doc_id"), start.alias("start"), stop.alias("stop")
    )


def _uncovered_windows(flank_words: int) -> Column:
    """Return the windows that a context's match does not cover, as (`anchor`, `start`) structs."""

    def build_window(n_before: Column) -> Column:
        words = (
            F.slice("before", 1, n_before),
            col("anchor"),
            F.slice("after", 1, flank_words - n_before),
        )
        return struct(xxhash64(*words).alias("anchor"), (-n_before).alias("start"))

    def is_uncovered(n_before: Column) -> Column:
        return (n_before > col("left")) | (flank_words - n_before > col("right"))

    anchor_offsets = sequence(flank_words - size("after"), size("before"))
    return transform(F.filter(anchor_offsets, is_uncovered), build_window)


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy(*_DOCUMENT).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("chain", count_if("after_gap").over(window_spec))
        .groupBy(*_DOCUMENT, "chain")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("source_doc_id").alias("source_doc_id"),
        )
        .drop("chain")
    )


@dataclass(frozen=True)
class _Anchors:
    """A batch's anchors. Each is selected by the windows that start at words `first` to `last`."""

    word_hashes: np.ndarray
    hashes: np.ndarray
    word: np.ndarray
    row: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def winnow(cls, texts: pa.Array, min_words: int, anchor_words: int) -> "_Anchors":
        words = Words.split(texts, WHITESPACE)
        row_idx, positions = expand_run_lengths(words.counts)
        word_hashes = words.hashes()
        n_candidates = min_words - anchor_words + 1
        ngrams = np.pad(
            hash_ngrams(word_hashes, row_idx, anchor_words), (0, n_candidates)
        )
        window_starts = np.flatnonzero(positions + min_words <= words.counts[row_idx])
        min_offsets = np.lib.stride_tricks.sliding_window_view(
            ngrams, n_candidates
        ).argmin(axis=1)
        selected = window_starts + min_offsets[window_starts]
        is_first = run_start_mask(selected)
        word_idx = selected[is_first]
        first = window_starts[is_first]
        last = window_starts[np.roll(is_first, -1)]
        return cls(
            word_hashes,
            ngrams[word_idx],
            word_idx,
            row_idx[word_idx],
            positions[word_idx],
            first,
            last,
        )


def _extract_anchors(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield anchor occurrences, salting all but one per anchor and batch to avoid skew."""
    for batch in rebatch_by_bytes(batches):
        anchors = _Anchors.winnow(batch["text"], min_words, anchor_words)
        doc_ids = batch["doc_id"].to_numpy()[anchors.row]
        order = np.argsort(anchors.hashes)
        is_first = run_start_mask(anchors.hashes[order])
        is_repeated = np.empty(len(order), bool)
        is_repeated[order] = ~(is_first & np.roll(is_first, -1))
        salted = anchors.hashes.copy()
        duplicate_idx = order[~is_first]
        salted[duplicate_idx] = splitmix64(
            splitmix64(doc_ids[duplicate_idx]) + duplicate_idx.view(np.uint64)
        )
        yield pa.record_batch(
            {
                "anchor": salted.view(np.int64),
                "doc_id": doc_ids,
                "place": anchors.place.astype(np.int32),
                "recurs": is_repeated,
            }
        )


def _extract_seeds(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors at `places`, with the flanking words of the windows that selected them."""
    for batch in rebatch_by_bytes(batches):
        anchors = _Anchors.winnow(batch["text"], min_words, anchor_words)
        row_idx, _ = expand_run_lengths(batch["places"].value_lengths().to_numpy())
        seed_keys = row_idx << 32 | batch["places"].flatten().to_numpy()
        seed_idx = np.flatnonzero(
            np.isin(anchors.row << 32 | anchors.place, seed_keys, assume_unique=True)
        )
        start = anchors.word[seed_idx]
        stop = anchors.word[seed_idx] + anchor_words
        n_before = start - anchors.first[seed_idx]
        n_after = anchors.last[seed_idx] + min_words - stop
        (left_idx, left_offset), (right_idx, right_offset) = expand_run_lengths(
            n_before
        ), expand_run_lengths(n_after)
        yield pa.record_batch(
            {
                "anchor": anchors.hashes[seed_idx].view(np.int64),
                "doc_id": batch["doc_id"].take(anchors.row[seed_idx]),
                "text_hash": batch["text_hash"].take(anchors.row[seed_idx]),
                "place": anchors.place[seed_idx].astype(np.int32),
                "before": to_hash_list_array(
                    anchors.word_hashes[start[left_idx] - 1 - left_offset], n_before
                ),
                "after": to_hash_list_array(
                    anchors.word_hashes[stop[right_idx] + right_offset], n_after
                ),
            }
        )


def _remove_spans(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Remove each text's spans, given as a sorted list of alternating start and stop offsets."""
    for batch in rebatch_by_bytes(
        pa.record_batch(list(pair), ["text", "edges"]) for pair in columns
    ):
        words = Words.split(batch["text"], WHITESPACE)
        data, offsets = flatten_text_bytes(batch["text"])
        row_idx, _ = expand_run_lengths(
            batch["edges"].value_lengths().fill_null(0).to_numpy() // 2
        )
        start, stop = (
            batch["edges"].flatten().to_numpy().reshape(-1, 2).T + words.bounds[row_idx]
        )
        word_starts = np.append(words.starts, len(data))
        byte_start, byte_stop = word_starts[start], np.minimum(
            word_starts[stop], offsets[row_idx + 1]
        )

        segment_lengths = np.diff(
            np.column_stack([byte_start, byte_stop]).ravel(),
            prepend=0,
            append=len(data),
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_bytes, removed_words = (
            np.bincount(row_idx, sizes, len(batch)).astype(np.int64)
            for sizes in (byte_stop - byte_start, stop - start)
        )
        deduplicated = to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
        ).view(pa.string())
        is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
        deduplicated = deduplicated.take(pa.array(np.arange(len(batch)), mask=is_null))
        yield pa.StructArray.from_arrays(
            [deduplicated, words.counts, removed_words],
            ["text", "n_words", "n_removed"],
        )
