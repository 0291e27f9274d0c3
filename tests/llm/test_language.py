"""Test Viterbi decoding against the naive recurrence, and language ID on synthetic languages."""

import random

import numpy as np
import pytest

from quotelake.llm.language import identify_languages, train_language_model
from quotelake.llm.viterbi import decode_segments
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import values

SYLLABLES = {
    "aa": "ka ti mo ra ne su",
    "bb": "sch ung ne ra eit ör",
    "cc": "ко ло ми ста жу",
    "dd": "कि मा नो रे",
}


def random_language_text(lang, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, random_language_text(lang, i, 50), lang)
        for lang in SYLLABLES
        for i in range(8)
    ]
    rows += [
        (None, "unlabelled", None),
        (1, None, "aa"),
        (2, "123", "ee"),
        (2, "123", "ee"),
    ]
    return train_language_model(with_conflicting_columns(make_documents(spark, rows)))


@pytest.mark.parametrize("penalty", [0, 7, 40, 10_000])
def test_decoded_segments_have_optimal_score(penalty):
    counts = np.array([0, 1, 63, 64, 65, 0, 700, 2])
    scores = (
        np.random.default_rng(penalty)
        .integers(-9, 1, (counts.sum(), 3))
        .astype(np.int32)
    )
    starts, labels = decode_segments(scores, counts, penalty)
    path = np.repeat(labels, np.diff(starts, append=len(scores)))
    for words in np.split(np.arange(len(scores)), np.cumsum(counts)):
        best = np.zeros(3)
        for word in words:
            best = np.maximum(best, best.max() - penalty) + scores[word]
        switches = np.count_nonzero(np.diff(path[words]))
        assert scores[words, path[words]].sum() - penalty * switches == best.max()


def test_spans_align_with_language_boundaries(spark, model):
    segments = [
        ("aa", "😀 " + random_language_text("aa", 91, 30) + ". "),
        ("bb", "Schung " + random_language_text("bb", 92, 90) + "\n"),
        ("cc", "КОЛОМИ "),
    ]
    segments += [("dd", random_language_text("dd", 93, 3) + "!")]
    text = "".join(segment for _, segment in segments)
    (row,) = collect_dicts(
        identify_languages(make_documents(spark, [(1, text)]), model)
    )
    assert [
        (span["lang"], text[span["start"] : span["stop"]]) for span in row["spans"]
    ] == segments
    assert row["lang_pred"] == "bb" and 0.6 < row["score"] < 0.9


def test_ignores_single_foreign_word_and_does_not_truncate_long_text(spark, model):
    loanword_text = f"{random_language_text('aa', 94, 10)} schungeit {random_language_text('aa', 95, 10)}"
    long_text = f"{random_language_text('aa', 96, 100_000)} {random_language_text('bb', 97, 200_000)}"
    result = collect_by_id(
        identify_languages(
            make_documents(spark, [(1, loanword_text), (2, long_text)]), model
        )
    )
    assert [
        (result[doc_id]["lang_pred"], len(result[doc_id]["spans"])) for doc_id in (1, 2)
    ] == [("aa", 1), ("bb", 2)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "12 ?! ½ 😀\u0301"),
        (3, "ελληνικά"),
        (3, "ελληνικά"),
        (4, "k"),
    ]
    result = values(
        identify_languages(
            with_conflicting_columns(make_documents(spark, rows)), model
        ).drop("spans")
    )
    assert model.languages == list(SYLLABLES)
    assert result[:3] == [(None, "und", 0), (1, "und", 0), (2, "und", 0)] and len(
        result
    ) == len(rows)
    assert all(lang in SYLLABLES and 0 < score <= 1 for _, lang, score in result[3:])


def test_empty_tables(spark, model):
    assert collect_dicts(identify_languages(make_documents(spark, []), model)) == []
    untrained = train_language_model(make_documents(spark, []))
    assert values(
        identify_languages(make_documents(spark, [(1, "ka")]), untrained)
    ) == [(1, "und", 0, [])]
