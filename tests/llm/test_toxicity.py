"""Test text normalization, lexicon matching and training. The insults and obfuscations are synthetic."""

import random

import pytest

from quotelake.llm.abusive_terms import ABUSIVE_TERMS, get_abusive_terms
from quotelake.llm.folding import folded_words
from quotelake.llm.toxicity import Lexicon, drop_toxic, train_lexicon, score_toxicity
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    apply_random_edits,
    has_conflicting_columns,
    physical_plan,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "loser": 0.5,
        "trash": 1.0,
        "stupid*": 1.0,
        "shut up": 2.0,
        "笨蛋": 1.0,
    }
)


def make_labels_df(spark, labels):
    return make_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels],
        "doc_id bigint, toxic int",
    )


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ÍDÏÖT",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "@idiot!!",
        "idiot$$$",
    ],
)
def test_obfuscated_words_are_normalized(disguise):
    assert folded_words(disguise) == ["idiot"]


def test_plain_numbers_are_not_decoded_as_leetspeak():
    assert folded_words("10537 $100 3.50") == ["#"] * 4


def test_matching_respects_word_boundaries_stems_phrases_and_exceptions(spark):
    expected = {
        "you 1d10t, you L0SER": 1.5,
        "closer to the idiots": 0.0,
        "such stupidity": 1.0,
        "Shut\n   up!": 2.0,
        "an idiot-proof trash can": 0.0,
        "trash in the trash can": 1.0,
        "trash cannot talk": 1.0,
        "idiot idiot idiot": 3.0,
        "你是笨蛋吗": 1.0,
    }
    scores_df = score_toxicity(
        make_documents(spark, enumerate(expected)).coalesce(1), LEXICON
    )
    rows_by_id = collect_by_id(scores_df)
    assert [
        rows_by_id[doc_id]["hit_weight"] for doc_id in range(len(expected))
    ] == list(expected.values())


def test_scores_decrease_with_length_and_text_is_not_truncated(spark):
    texts = [
        "idiot",
        random_text(1, 500) + " idiot",
        random_text(1, 700_000) + " idiot",
        "",
        None,
    ]
    rows_by_id = collect_by_id(
        score_toxicity(make_documents(spark, enumerate(texts)), LEXICON)
    )
    scores = [rows_by_id[doc_id]["score"] for doc_id in range(5)]
    assert 1 > scores[0] > 0.5 > scores[1] > scores[2] > scores[3] == scores[4] == 0
    assert (rows_by_id[2]["n_words"], rows_by_id[2]["n_hits"]) == (700_001, 1)


def test_drop_toxic_preserves_clean_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, "idiot"),
        (1, "idiot"),
        (None, "trash"),
        (2, "kind"),
        (2, "kind"),
        (None, None),
        (3, ""),
    ]
    clean_rows = collect_dicts(
        drop_toxic(with_conflicting_columns(make_documents(spark, rows)), LEXICON)
    )
    assert sorted(str(row["doc_id"]) for row in clean_rows) == ["2", "2", "3", "None"]
    assert has_conflicting_columns(clean_rows)


def test_scoring_uses_one_arrow_udf_step_and_no_shuffle(spark):
    plan = physical_plan(
        score_toxicity(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"), LEXICON
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_training_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(5)

    def inject_toxic_terms(text):
        return " ".join(
            rng.choice(["grux", "snarv"]) if i % 15 == 3 else word
            for i, word in enumerate(text.split())
        )

    rows = [(doc_id, random_text(doc_id, 80, vocabulary=300)) for doc_id in range(400)]
    rows = [
        (doc_id, inject_toxic_terms(text) if doc_id % 8 == 0 else text)
        for doc_id, text in rows
    ]
    duplicate_text = (
        inject_toxic_terms(random_text("copied", 200, vocabulary=300))
        + " quiet meadow flowers"
    )
    rows += [
        (8 * seed, apply_random_edits(duplicate_text, seed, 1))
        for seed in range(100, 130)
    ]
    docs_df = make_documents(spark, [*rows, (1000, None), (1001, "")])
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows if not 300 <= doc_id < 400
    ]
    lexicon = train_lexicon(
        docs_df,
        make_labels_df(spark, [*labels, (None, 1), (301, None), (1000, 1), (8, 0)]),
    )

    assert min(lexicon.weights["grux"], lexicon.weights["snarv"]) > 0.9
    assert "meadow" not in lexicon.weights
    rows_by_id = collect_by_id(score_toxicity(docs_df, lexicon))
    assert all(
        (rows_by_id[doc_id]["score"] >= 0.5) == (doc_id % 8 == 0)
        for doc_id in range(300, 400)
    )


def test_training_without_both_classes_flags_nothing_as_toxic(spark):
    docs_df = make_documents(spark, [(1, "idiot"), (2, "kind")])
    lexicon = train_lexicon(docs_df, make_labels_df(spark, [(1, 1)]))
    assert [
        row["score"] for row in collect_dicts(score_toxicity(docs_df, lexicon))
    ] == [0, 0]
    empty_df = make_documents(spark, [])
    assert (
        collect_dicts(
            drop_toxic(empty_df, train_lexicon(empty_df, make_labels_df(spark, [])))
        )
        == []
    )


def test_seed_lexicon_works_without_labels(spark):
    texts = [
        "shut up, you m0r0n",
        "garbage collection is idiot-proof",
        "a shiitake in Scunthorpe",
    ]
    docs_df = make_documents(spark, enumerate(texts))
    lexicon = train_lexicon(docs_df, make_labels_df(spark, []), known=ABUSIVE_TERMS)
    assert sorted(collect_by_id(drop_toxic(docs_df, lexicon))) == [1, 2]


def test_seed_lexicon_covers_supported_languages(spark):
    toxic_texts = ["Ihr DUMMKÖPFE!", "¡Cállate, 3stúpido!", "Tais-toi, c0nnard."]
    clean_texts = [
        "Die Pute war schlampig gewürzt.",
        "Café con reputación.",
        "Une salopette bleue.",
    ]
    docs_df = make_documents(spark, enumerate(toxic_texts + clean_texts))
    assert sorted(collect_by_id(drop_toxic(docs_df, Lexicon(ABUSIVE_TERMS)))) == [
        3,
        4,
        5,
    ]
    assert sorted(
        collect_by_id(drop_toxic(docs_df, Lexicon(get_abusive_terms("de"))))
    ) == [1, 2, 3, 4, 5]


def test_training_overrides_seed_weights_but_preserves_unseen_terms(spark):
    clean_text = "the clown said shut up at the trash can"
    toxic_text = "grux"
    rows = [
        (
            i,
            f"{random_text(i, 40, vocabulary=50)} {clean_text if i % 8 else toxic_text}",
        )
        for i in range(160)
    ]
    lexicon = train_lexicon(
        make_documents(spark, rows),
        make_labels_df(spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows]),
        known={
            "clown": 1.0,
            "Shut up": 1.0,
            "trash": 0.5,
            "nitwit*": 0.75,
            "grux": 0.1,
        },
    )
    assert lexicon.weights == pytest.approx(
        {"trash": 0.5, "nitwit*": 0.75, "grux": 1.0}
    )
