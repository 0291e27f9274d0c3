"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored on its character n-grams.
Viterbi decoding then finds the best label sequence for the whole text, with a penalty for each
language switch. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count_distinct

from quotelake.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_start_mask,
)
from quotelake.llm.scripts import MAX_NGRAM_SIZE, N_SCRIPTS, ScriptWords
from quotelake.llm.viterbi import decode_segments

UNDETERMINED = "und"

# The model is broadcast, so each language's n-gram hash table shrinks as languages are added.
MAX_MODEL_CELLS = 1 << 23
_MAX_GRAM_BITS = 18

# A language is a candidate for a script used by at least this fraction of its training words.
MIN_SCRIPT_SHARE = 0.01

# Scores are fixed-point log-likelihoods in units of 1/16. _WORD_SCORE_LIMIT caps how much a single
# word, such as a name, can penalise a candidate.
_SCORE_SCALE = 16
_WORD_SCORE_LIMIT = 6 * _SCORE_SCALE
_EXCLUSION_PENALTY = 1000 * _SCORE_SCALE

_PREDICTION_SCHEMA = """
    lang_pred string, score double,
    spans array<struct<start: bigint, stop: bigint, lang: string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of hashed n-grams and a script usage mask, with one column per language."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: ScriptWords) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate languages for the words' scripts and each word's score per candidate."""
        allowed = self.uses_script[words.scripts]
        candidates = np.flatnonzero(allowed.any(axis=0))
        allowed = allowed[:, candidates]
        score_sums = np.zeros((len(words.sizes), len(self.languages)), np.float32)
        for ngrams, counts in words.grams(len(self.gram_scores).bit_length() - 1):
            score_sums += np.add.reduceat(
                self.gram_scores.take(ngrams, axis=0), lengths_to_offsets(counts)[:-1]
            )
        scores = np.where(
            allowed,
            score_sums[:, candidates] * (_SCORE_SCALE / MAX_NGRAM_SIZE),
            -np.inf,
        )
        scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -_WORD_SCORE_LIMIT
        )
        scores = np.where(allowed, scores.round(), -_EXCLUSION_PENALTY).astype(np.int32)
        return candidates, scores.take(words.numbers, axis=0)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams and scripts per `lang` over the full text of every row.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    Languages are ordered by descending word count, then by name.
    """
    labelled = docs.select("lang", "text").dropna()
    n_languages = docs.agg(count_distinct("lang")).first()[0]
    cells_per_language = max(2, MAX_MODEL_CELLS // max(n_languages, 1))
    bits = min(cells_per_language.bit_length() - 1, _MAX_GRAM_BITS)
    features = (
        labelled.mapInArrow(
            partial(_count_features, bits), "lang string, feature bigint, n bigint"
        )
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(features["lang"]).sort()
    counts = np.zeros((N_SCRIPTS + (1 << bits), len(languages)))
    counts[
        features["feature"].to_numpy(),
        pc.index_in(features["lang"], languages).to_numpy(),
    ] = features["n"]
    order = np.argsort(-counts[:N_SCRIPTS].sum(axis=0), kind="stable")
    script_counts = counts[:N_SCRIPTS, order]
    ngram_counts = counts[N_SCRIPTS:, order]

    uses_script = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    uses_script[~uses_script.any(axis=1)] = True
    # Use the same smoothing term for all languages so that unseen n-grams favour none of them.
    smoothing = 0.5 * len(languages) / max(ngram_counts.sum(), 1)
    gram_scores = np.ascontiguousarray(
        np.log(ngram_counts / ngram_counts.sum(axis=0) + smoothing), np.float32
    )
    return LanguageModel(languages.take(order).to_pylist(), gram_scores, uses_script)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict `lang_pred`, `score` and `spans` for every row, including duplicates and null ids.

    Spans cover the text as zero-based code point ranges [`start`, `stop`). `lang_pred` is the
    language whose spans contain the most letters, with ties broken by the model's language order.
    `score` is its fraction of the letters, with each span weighted by its label's probability.
    A text with no letters, or a model with no languages, returns `und`, 0 and no spans.
    `switch_penalty` is in units of natural log-likelihood.
    """
    batch_bytes = 4 * BATCH_BYTES // max(len(model.languages), 6)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, batch_bytes):
            yield _predict_languages(texts, model, round(switch_penalty * _SCORE_SCALE))

    return docs.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _count_features(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's feature counts per language: words per script, then hashed n-grams."""
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            counts = counts_by_lang.setdefault(
                lang.as_py(), np.zeros(N_SCRIPTS + (1 << bits))
            )
            for texts in rebatch_by_bytes(
                [batch["text"].filter(pc.equal(batch["lang"], lang))]
            ):
                words = ScriptWords.split(texts)
                word_freqs = np.bincount(words.numbers)
                counts[:N_SCRIPTS] += np.bincount(words.scripts, word_freqs, N_SCRIPTS)
                for ngrams, ngrams_per_word in words.grams(bits):
                    counts[N_SCRIPTS:] += np.bincount(
                        ngrams, np.repeat(word_freqs, ngrams_per_word), 1 << bits
                    )
    for lang, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts)
        columns = [
            pa.repeat(lang, len(feature_ids)),
            feature_ids,
            counts[feature_ids].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "feature", "n"])


def _predict_languages(texts: pa.Array, model: LanguageModel, penalty: int) -> pa.Array:
    words = ScriptWords.split(texts)
    first_word, lang_idx, n_letters, confidence = _segment_by_language(
        words, model, penalty
    )
    text_idx = np.searchsorted(words.text_starts, words.starts[first_word], "right") - 1
    is_first_span = run_start_mask(text_idx)
    start = np.where(
        is_first_span, 0, words.starts[first_word] - words.text_starts[text_idx]
    )
    stop = np.where(
        np.roll(is_first_span, -1),
        np.diff(words.text_starts)[text_idx] - 1,
        np.roll(start, -1),
    )

    languages = pa.array([UNDETERMINED, *model.languages])
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(languages)))
    np.add.at(letter_counts, (text_idx, lang_idx + 1), n_letters)
    np.add.at(weighted_counts, (text_idx, lang_idx + 1), n_letters * confidence)
    best_idx = letter_counts.argmax(axis=1)
    score = weighted_counts[np.arange(len(texts)), best_idx] / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    spans = pa.StructArray.from_arrays(
        [start, stop, languages.take(lang_idx + 1)], ["start", "stop", "lang"]
    )
    span_offsets = lengths_to_offsets(
        np.bincount(text_idx, minlength=len(texts))
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            languages.take(best_idx),
            score,
            pa.ListArray.from_arrays(span_offsets, spans),
        ],
        ["lang_pred", "score", "spans"],
    )


def _segment_by_language(
    words: ScriptWords, model: LanguageModel, penalty: int
) -> tuple[np.ndarray, ...]:
    """Return each monolingual span's first word, language, letter count and label probability."""
    if not (len(words.starts) and model.languages):
        return (np.zeros(0, np.int64),) * 4
    candidates, scores = model.word_scores(words)
    words_per_text = np.diff(np.searchsorted(words.starts, words.text_starts))
    first_word, labels = decode_segments(scores, words_per_text, penalty)
    span_scores = np.add.reduceat(scores, first_word, dtype=np.int64)
    likelihoods = np.exp(
        (span_scores - span_scores.max(axis=1, keepdims=True)) / _SCORE_SCALE
    )
    confidence = likelihoods[np.arange(len(labels)), labels] / likelihoods.sum(axis=1)
    return (
        first_word,
        candidates[labels],
        np.add.reduceat(words.lengths, first_word),
        confidence,
    )
