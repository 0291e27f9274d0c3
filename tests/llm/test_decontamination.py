"""Test suffix arrays and verbatim matching against brute-force reference implementations."""

import random

import numpy as np
import pytest

from quotelake.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    get_longest_matches,
    find_verbatim_matches,
)
from quotelake.llm.suffix_arrays import SuffixArray
from tests.llm.corpus import (
    make_benchmark,
    make_documents,
    has_conflicting_columns,
    random_text,
    collect_dicts,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import values


def maximal_matches(doc, item, window):
    for doc_start in range(len(doc)):
        for item_start in range(len(item)):
            pairs = zip([*doc[doc_start:], 0], [*item[item_start:], 1], strict=False)
            length = next(n for n, (a, b) in enumerate(pairs) if a != b)
            extends_left = (
                doc_start and item_start and doc[doc_start - 1] == item[item_start - 1]
            )
            if length >= min(window, len(item)) and not extends_left:
                yield doc_start, item_start, length


@pytest.mark.parametrize("symbols", [1, 2, 5, 100_000])
def test_suffixes_are_sorted(symbols):
    rng = random.Random(symbols)
    tokens = [rng.randrange(symbols) for _ in range(200)] * 3 + [symbols]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert SuffixArray(np.array(tokens)).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_finds_all_maximal_matches(spark, block_bytes):
    docs = [(i, random_text(i, 3 * i, vocabulary=3)) for i in range(30)]
    items = [(i, random_text(-i, 2 * i, vocabulary=3)) for i in range(13)]
    matches = find_verbatim_matches(
        make_documents(spark, docs), make_benchmark(spark, items), 5, block_bytes
    )
    expected = [
        (doc_id, str(item_id), *match)
        for doc_id, doc in docs
        for item_id, item in items
        for match in maximal_matches(doc.split(), item.split(), 5)
    ]
    assert values(
        matches.dropna(), "doc_id", "item_id", "doc_start", "item_start", "length"
    ) == sorted(expected)

    report = collect_dicts(build_contamination_report(matches))
    assert len(report) == len(docs)
    for row in report:
        doc_matches = [match for match in expected if match[0] == row["doc_id"]]
        assert row["n_hit"] == len(
            {start + n for *_, start, _, length in doc_matches for n in range(length)}
        )
        assert row["item_ids"] == sorted({match[1] for match in doc_matches})


def test_longest_match_ignores_case_and_punctuation(spark):
    item = "a b c d e f g h i j k é"
    docs = [
        (5, "so: A-B c d e f g h i j k É"),
        (7, "x y (a b c d e\nf g h i j k é)"),
        (8, item),
        (1, item[:17]),
    ]
    matches = find_verbatim_matches(
        make_documents(spark, docs), make_benchmark(spark, [(3, item)])
    )
    assert values(get_longest_matches(matches)) == [("3", 12, 7, 2, 0)]
    assert values(build_contamination_report(matches), "doc_id", "n_hit") == [
        (1, 0),
        (5, 11),
        (7, 12),
        (8, 12),
    ]


def test_drop_contaminated_filters_edge_case_rows_independently(spark):
    leaked_text = random_text("leak", 12)
    items = make_benchmark(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, "short item"),
            (2, None),
            (3, "..."),
        ],
    )
    rows = [
        (1, f"{random_text(1, 700_000)} {leaked_text}"),
        (2, leaked_text),
        (2, leaked_text),
        (2, "clean"),
        (None, "A short item."),
    ]
    rows += [(None, "short"), (3, "item"), (4, None), (5, ""), (5, "")]
    with disable_broadcast_joins(spark):
        result = collect_dicts(
            drop_contaminated(
                with_conflicting_columns(make_documents(spark, rows)), items
            )
        )
    assert sorted(str(row["text"]) for row in result) == [
        "",
        "",
        "None",
        "clean",
        "item",
        "short",
    ]
    assert has_conflicting_columns(result)


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "a b")])
    items = make_benchmark(spark, [(1, "a b")])
    assert values(
        build_contamination_report(find_verbatim_matches(docs, items.limit(0)))
    ) == [(1, 2, 0, 0, [])]
    assert collect_dicts(drop_contaminated(docs.limit(0), items)) == []
