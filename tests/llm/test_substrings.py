"""Test seed-and-extend substring deduplication against a brute-force sliding window."""

import itertools

import pytest

from quotelake.llm import substrings
from quotelake.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    has_conflicting_columns,
    random_text,
    collect_dicts,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import values


def brute_force_repeats(texts, width):
    first_doc_by_window = {}
    for doc_id, words in enumerate(map(str.split, texts)):
        source_ids = [doc_id] * len(words)
        for start in range(len(words) - width + 1):
            source_id = first_doc_by_window.setdefault(
                tuple(words[start : start + width]), doc_id
            )
            source_ids[start : start + width] = [
                min(source_id, previous_id)
                for previous_id in source_ids[start : start + width]
            ]
        for is_repeated, (*span,) in itertools.groupby(
            enumerate(source_ids), lambda item: item[1] < doc_id
        ):
            if is_repeated:
                yield doc_id, span[0][0], span[-1][0] + 1, min(
                    source_id for _, source_id in span
                )


@pytest.mark.parametrize(("width", "vocabulary"), [(13, 2), (6, 4), (1, 3000)])
def test_repeated_spans_match_brute_force(spark, width, vocabulary):
    # With a small vocabulary, most anchors recur in a different context from their first occurrence.
    texts = [random_text(seed, 2 * seed, vocabulary) for seed in range(70)]
    texts += [
        apply_random_edits(random_text("passage", 120), seed, seed % 9)
        for seed in range(90)
    ]
    texts += ["la " * 200, "la " * 13, "la " * 12]
    spans_df = find_repeated_spans(make_documents(spark, enumerate(texts)), width)
    assert values(spans_df, "doc_id", "start", "stop", "source_doc_id") == list(
        brute_force_repeats(texts, width)
    )


def test_span_removal_preserves_remaining_text_in_edge_cases(spark):
    passage = random_text("passage", 13)
    duplicate_text = random_text("twice", 20)
    long_text = random_text("long", 700_000)
    cases = [
        (None, passage, passage, 0),
        (-5, f"{passage} and {passage}", f"{passage} and {passage}", 0),
        (1, f" Été\t{passage.replace(' ', '\n ')}\n\nfin  x ", " Été\tfin  x ", 13),
        (2, passage, "", 13),
        (3, passage.upper(), passage.upper(), 0),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, duplicate_text, duplicate_text, 0),
        (6, duplicate_text, duplicate_text, 0),
        (7, f"{duplicate_text} one", "one", 20),
        (7, "other", "other", 0),
        (8, f"{long_text} {passage}", f"{long_text} ", 13),
    ]
    with disable_broadcast_joins(spark):
        deduplicated_df = remove_repeated_spans(
            with_conflicting_columns(make_documents(spark, [row[:2] for row in cases]))
        )
    assert values(deduplicated_df, "doc_id", "text", "n_removed") == [
        (row[0], *row[2:]) for row in cases
    ]
    assert has_conflicting_columns(collect_dicts(deduplicated_df))


def test_span_removal_handles_empty_input_and_null_text(spark):
    assert collect_dicts(remove_repeated_spans(make_documents(spark, []))) == []
    assert values(
        remove_repeated_spans(make_documents(spark, [(1, None)])), "text", "n_words"
    ) == [(None, 0)]


def test_duplicates_of_edited_passage_add_no_window_lookups(spark, monkeypatch):
    row_counts = []
    original_with_earliest = substrings._with_earliest

    def spy_with_earliest(seeds_df, fields, stage):
        if not fields:
            row_counts.append(seeds_df.count())
        return original_with_earliest(seeds_df, fields, stage)

    monkeypatch.setattr(substrings, "_with_earliest", spy_with_earliest)
    passage = random_text("passage", 300)
    for n_copies in (1, 70):
        texts = [passage, *[apply_random_edits(passage, 1, 8)] * n_copies]
        spans_df = find_repeated_spans(make_documents(spark, enumerate(texts)))
        actual = values(spans_df, "doc_id", "start", "stop", "source_doc_id")
        assert actual == list(brute_force_repeats(texts, 13))
    assert 0 < row_counts[0] == row_counts[1]


def test_duplicate_seeds_increase_row_count_of_only_one_join(spark, monkeypatch):
    original_lookup = substrings.lookup
    passage = random_text("passage", 300)

    def get_join_row_counts(n_copies):
        row_counts = []

        def spy_lookup(*args):
            joined_df = original_lookup(*args)
            row_counts.append(joined_df.count())
            return joined_df

        monkeypatch.setattr(substrings, "lookup", spy_lookup)
        find_repeated_spans(
            make_documents(
                spark,
                enumerate([passage, *[apply_random_edits(passage, 1, 8)] * n_copies]),
            )
        )
        return row_counts

    increased = [
        scaled > baseline
        for baseline, scaled in zip(
            get_join_row_counts(2), get_join_row_counts(70), strict=True
        )
    ]
    assert increased.count(True) == 1
