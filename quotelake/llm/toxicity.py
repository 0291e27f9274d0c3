"""Toxicity scoring with a weighted lexicon, matched against normalised text with Aho-Corasick.

A lexicon is written by hand, learned from labelled documents, or both. Scoring needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    octet_length,
    tanh,
    try_divide,
    when,
    xxhash64,
)

from quotelake.llm.arrays import rebatch_by_bytes, decode_texts
from quotelake.llm.folding import folded_words
from quotelake.llm.frames import workspace

# Harmless phrases that contain a word which is often abusive.
ALLOWLIST_PHRASES = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

STEM_LENGTHS = (5, 6, 7)

# Smoothing added to every word count so one weak hit cannot dominate a short text's score.
PIVOT_WORDS = 100

# Prior probability that a term is a toxicity marker, and the assumed precision of a marker.
_MARKER_PRIOR = 0.002
_MARKER_PRECISION = 0.95
_MIN_WEIGHT = 0.05

# Pseudocount of toxic occurrences added to each seed term.
_KNOWN_USES = 2

_SCORE_SCHEMA = "score double, n_words bigint, n_hits bigint, hit_weight double"
_TERM_OCCURRENCE_SCHEMA = "term string, context bigint, clean bigint"


@dataclass(frozen=True)
class Lexicon:
    """Words, phrases and stems (`idiot*`) with positive weights, plus the score calibration.

    Hits contained in one of the `exceptions` are ignored. With `calibration` (a, b, c), the log
    odds of the score are a * ln(total hit weight) - b * ln(words + PIVOT_WORDS) + c.
    By default, a total weight of 1 in about 300 words scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    calibration: tuple[float, float, float] = (3.0, 1.5, 9.0)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute a 0-1 `score` and hit statistics for every row, including duplicates and null ids.

    Texts with no hits, including null and empty texts, score 0. If several terms start at the
    same word, only the highest-weighted one counts.
    """
    return docs.select("doc_id", _build_score_column(lexicon).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Filter to rows scoring strictly below `threshold`. Null and empty texts are kept."""
    return docs.filter(_build_score_column(lexicon)["score"] < threshold)


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWLIST_PHRASES,
    max_toxic_rows: int = 5_000,
    max_clean_rows: int = 20_000,
    max_terms: int = 10_000,
    known: Mapping[str, float] | None = None,
) -> Lexicon:
    """Learn terms, weights and calibration from `labels` (`doc_id`, `toxic` as 0 or 1).

    Trains on a deterministic sample of at most `max_toxic_rows` and `max_clean_rows` documents.
    Label rows containing a null are ignored, and an id with both labels is treated as toxic.

    `known` provides seed terms and initial weights, which are discounted by occurrences in clean
    texts. If either class is missing, the lexicon contains only the seed terms; if there are
    none, every text scores 0.
    """
    seed_lexicon = Lexicon(
        {_folded(term): weight for term, weight in (known or {}).items()}, exceptions
    )
    with workspace(docs.sparkSession) as stage:
        sample = stage(
            _sample_labelled_texts(docs, labels, max_toxic_rows, max_clean_rows)
        )
        class_bytes = dict(
            sample.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
        )
        if len(class_bytes) < 2:
            return seed_lexicon
        term_counts = (
            sample.mapInArrow(
                partial(_extract_term_occurrences, seed_lexicon),
                _TERM_OCCURRENCE_SCHEMA,
            )
            .groupBy("term")
            .agg(
                count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
            )
        )
        terms = _select_top_terms(
            term_counts,
            seed_lexicon,
            class_bytes[True] / sum(class_bytes.values()),
            max_terms,
        )
        learned, toxic_loo_lexicon, clean_loo_lexicon = (
            Lexicon(
                {row["term"]: row[weight_col] for row in terms if row[weight_col]},
                exceptions,
            )
            for weight_col in ("weight", "less_one_toxic", "less_one_clean")
        )
        # Score with leave-one-out (LOO) weights so the calibration reflects unseen texts.
        scored_toxic, scored_clean = (
            sample.filter(col("toxic") == label).select(
                "toxic", _build_score_column(lexicon).alias("found")
            )
            for label, lexicon in (
                (True, toxic_loo_lexicon),
                (False, clean_loo_lexicon),
            )
        )
        return Lexicon(
            learned.weights,
            exceptions,
            _fit_calibration(scored_toxic.union(scored_clean)),
        )


def _build_score_column(lexicon: Lexicon) -> Column:
    @arrow_udf(_SCORE_SCHEMA)
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon)
        for texts in rebatch_by_bytes(batches):
            n_words, hits = [], []
            for words in map(folded_words, decode_texts(texts)):
                n_words.append(len(words))
                hits.append(_hit_weights(automaton, words))
            hit_weight = np.array(list(map(math.fsum, hits)))
            has_hits = hit_weight > 0
            score = np.zeros(len(texts))
            features = _build_features(
                hit_weight[has_hits], np.array(n_words)[has_hits]
            )
            score[has_hits] = _sigmoid(features @ lexicon.calibration)
            yield pa.StructArray.from_arrays(
                [score, n_words, list(map(len, hits)), hit_weight],
                ["score", "n_words", "n_hits", "hit_weight"],
            )

    return toxicity("text")


def _folded(term: str) -> str:
    return " ".join(folded_words(term)) + ("*" if term.endswith("*") else "")


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build the matcher, using spaces as word boundaries and a weight of None for exceptions."""
    automaton = ahocorasick.Automaton()
    terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
    for term, weight in [*terms, *((phrase, None) for phrase in lexicon.exceptions)]:
        if words := folded_words(term):
            pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
            automaton.add_word(pattern, (len(pattern), term, weight))
    automaton.make_automaton()
    return automaton


def _find_hits(
    automaton: ahocorasick.Automaton, words: list[str]
) -> Iterator[tuple[int, str, float]]:
    """Yield (first word position, term, weight) for each hit not inside an allowlisted phrase."""
    text = f" {' '.join(words)} "
    matches = sorted(
        (end + 1 - length, weight is not None, end, term, weight)
        for end, (length, term, weight) in (
            automaton.iter(text) if len(automaton) else ()
        )
    )
    allowlisted_end, position, prev_start = -1, 0, 0
    for start, is_term, end, term, weight in matches:
        if not is_term:
            allowlisted_end = max(allowlisted_end, end)
        elif end > allowlisted_end:
            position = position + text.count(" ", prev_start, start)
            prev_start = start
            yield position, term, weight


def _hit_weights(automaton: ahocorasick.Automaton, words: list[str]) -> list[float]:
    max_weights: dict[int, float] = {}
    for position, _, weight in _find_hits(automaton, words):
        max_weights[position] = max(weight, max_weights.get(position, 0.0))
    return list(max_weights.values())


def _build_features(hit_weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.log(hit_weight), -np.log(n_words + PIVOT_WORDS), np.ones(len(n_words))]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int
) -> DataFrame:
    """Return distinct non-empty texts with their labels, at most one per sampled id."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    toxic_sample, clean_sample = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
        for label, max_rows in ((True, max_toxic), (False, max_clean))
    )
    return (
        docs.select("doc_id", "text")
        .filter(col("text") != "")
        .join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("toxic", "text")
        .distinct()
    )


def _select_top_terms(
    term_counts: DataFrame, starter: Lexicon, toxic_share: float, max_terms: int
) -> list[Row]:
    """Return the highest-weighted terms with their full and leave-one-out weights."""
    seed_terms = pa.table(
        {"term": list(starter.weights), "known": list(starter.weights.values())}
    )
    seed_terms = term_counts.sparkSession.createDataFrame(
        seed_terms, "term string, known double"
    )
    compute_weight = partial(_term_weight, known=col("known"), toxic_share=toxic_share)
    n_toxic, n_clean = col("toxic"), col("clean")
    return (
        term_counts.join(seed_terms, "term", "full")
        .fillna(0)
        .select(
            "term",
            compute_weight(n_toxic, n_clean).alias("weight"),
            compute_weight(greatest(n_toxic - 1, lit(0)), n_clean).alias(
                "less_one_toxic"
            ),
            compute_weight(n_toxic, greatest(n_clean - 1, lit(0))).alias(
                "less_one_clean"
            ),
        )
        .filter("less_one_clean > 0")
        .orderBy(desc("weight"), desc("less_one_clean"), "term")
        .take(max_terms)
    )


def _term_weight(
    toxic: Column, clean: Column, known: Column, toxic_share: float
) -> Column:
    """Weight a term by its posterior probability of being a toxicity marker times its precision.

    For a seed term, the `known` weight replaces that probability if it gives a higher result.
    Weights below `_MIN_WEIGHT` become null.
    """
    precision = 1 - (1 - _MARKER_PRECISION) * (1 - toxic_share)
    log_odds = (
        math.log(_MARKER_PRIOR)
        + toxic * math.log(precision / toxic_share)
        + clean * math.log(1 - _MARKER_PRECISION)
    )
    learned_weight = (0.5 + 0.5 * tanh(log_odds / 2)) * try_divide(toxic, toxic + clean)
    seed_weight = known * (toxic + _KNOWN_USES) / (toxic + _KNOWN_USES + clean)
    weight = greatest(when(toxic > 1, learned_weight), seed_weight)
    return when(weight >= _MIN_WEIGHT, weight)


def _extract_term_occurrences(
    starter: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one context per term of each toxic text, and per-batch clean document frequencies.

    A context is a hash of a word and its two neighbours. Counting distinct contexts prevents
    near-duplicates of a toxic text from inflating the weights of its ordinary words.
    """
    schema = pa.schema(
        {"term": pa.string(), "context": pa.int64(), "clean": pa.int64()}
    )
    automaton = _build_automaton(starter)
    for batch in rebatch_by_bytes(batches):
        toxic_contexts, clean_counts = set(), Counter()
        for is_toxic, text in zip(
            batch["toxic"].to_pylist(), decode_texts(batch["text"]), strict=True
        ):
            words = folded_words(text)
            positions = _term_positions(words)
            # Seed terms, including phrases, only count outside allowlisted phrases.
            for term in positions.keys() & starter.weights.keys():
                del positions[term]
            positions |= {
                term: position for position, term, _ in _find_hits(automaton, words)
            }
            if not is_toxic:
                clean_counts.update(positions.keys())
                continue
            for term, position in positions.items():
                context = " ".join(words[max(position - 1, 0) : position + 2])
                toxic_contexts.add((term, xxhash.xxh32_intdigest(context.encode())))
        terms = [term for term, _ in toxic_contexts] + list(clean_counts)
        contexts = [context for _, context in toxic_contexts] + [None] * len(
            clean_counts
        )
        yield pa.record_batch(
            [terms, contexts, [0] * len(toxic_contexts) + list(clean_counts.values())],
            schema,
        )


def _term_positions(words: list[str]) -> dict[str, int]:
    """Map each word and stem to the position of one of its occurrences."""
    word_positions = {word: position for position, word in enumerate(words)}
    stem_positions = {
        word[:length] + "*": position
        for length in STEM_LENGTHS
        for word, position in word_positions.items()
        if len(word) >= length
    }
    return word_positions | stem_positions


def _fit_calibration(
    scored: DataFrame, n_iterations: int = 500
) -> tuple[float, float, float]:
    """Fit a logistic regression on sampled texts with hits, L2-regularised towards the default."""
    table = scored.select("toxic", "found.hit_weight", "found.n_words").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    is_toxic, hit_weight, n_words = (column.to_numpy() for column in table.columns)
    has_hits = hit_weight > 0
    features = _build_features(hit_weight[has_hits], n_words[has_hits])
    coefs = default_coefs = np.array(Lexicon.calibration)
    # Use an upper bound on the Hessian so that updates cannot overshoot.
    step_size = np.linalg.inv(features.T @ features / 4 + np.eye(3))
    for _ in range(n_iterations):
        residuals = is_toxic[has_hits] - _sigmoid(features @ coefs)
        coefs = coefs + step_size @ (features.T @ residuals - (coefs - default_coefs))
    return tuple(coefs.tolist())
