"""Test the parity-sketch similarity join against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import jaccard
from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from quotelake.llm.parity_sketches import Blocks, ShingleSets
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    apply_random_edits,
    has_conflicting_columns,
    random_text,
    collect_dicts,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import values


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, percent):
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def reference_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


def make_near_duplicates(seed):
    """Generate near-duplicates on both sides of similarity thresholds and band boundaries.

    Also includes edit chains, shared boilerplate and edge-case texts.
    """
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "É a",
        "é a",
        "a b",
        "a b",
        "la " * 300,
        "la " * 9,
    ]
    for size in (9, 12, 17, 33, 66, 130, 260):
        base = edited = random_text(f"{seed} {size}", size)
        texts += [base, base.upper().replace(" ", "\t\n")]
        for i in range(8):
            edited = apply_random_edits(edited, f"{seed} chain {i}", 1 + size // 100)
            texts += [
                edited,
                apply_random_edits(base, f"{seed} {i}", 1 + i * size // 200),
            ]
            texts += [" ".join(base.split()[: size - 1 - i * size // 30])]
    texts += [random_text("footer", 60) + " " + random_text(i, i) for i in range(1, 30)]
    random.Random(seed).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 97])
@pytest.mark.parametrize("width", [1, 3, 5])
def test_sketches_have_no_false_negatives(width, percent):
    texts = make_near_duplicates(width * percent)
    exact = [shingles(text, width) for text in texts]
    sets = ShingleSets.of(pa.array(texts), width)
    assert sets.sizes.tolist() == list(map(len, exact))

    blocks = Blocks.of(sets, percent)
    prefix_lengths = blocks.reach + blocks.margin
    probes = list(
        map(
            set,
            np.split(
                blocks.leading(prefix_lengths), lengths_to_offsets(prefix_lengths)[1:-1]
            ),
        )
    )
    bits = sets.bit_sketches().reshape(len(texts), -1)
    for left, right in brute_force_similar_pairs(exact, percent):
        assert np.bitwise_count(bits[left] ^ bits[right]).sum() <= len(
            exact[left] ^ exact[right]
        )
        entries = itertools.product(
            *(np.flatnonzero(blocks.owner == row) for row in (left, right))
        )
        is_candidate = any(
            len(probes[a] & probes[b]) >= blocks.margin[a] for a, b in entries
        )
        assert is_candidate or exact[left] == exact[right]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(5, 80)], ids=str
)
def test_clusters_match_reference_connected_components(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    texts = make_near_duplicates(similarity.percent)
    exact = [shingles(text, similarity.shingle_words) for text in texts]
    roots = reference_components(
        len(texts), brute_force_similar_pairs(exact, similarity.percent)
    )
    with disable_broadcast_joins(spark):
        clusters = cluster_near_duplicates(
            make_documents(spark, enumerate(texts)), similarity
        )
    expected = [(n, len(exact[n]), roots[n]) for n in range(len(texts))]
    assert values(clusters, "doc_id", "n_shingles", "component_id") == expected


def test_similar_pairs_and_class_members_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    texts = make_near_duplicates("pairs")
    exact = [shingles(text, 5) for text in texts]
    class_ids = [
        exact.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(exact)
    ]
    pairs, members = find_similar_pairs(make_documents(spark, enumerate(texts)))
    assert values(members, "doc_id", "class_id") == list(enumerate(class_ids))
    assert values(pairs) == [
        (a, b, len(exact[a] & exact[b]) / len(exact[a] | exact[b]))
        for a, b in brute_force_similar_pairs(exact, 80)
        if (class_ids[a], class_ids[b]) == (a, b)
    ]


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h i j"),
        (3, "k l m n o p q r"),
        (4, "k l m n o p q r s"),
    ]
    result = collect_by_id(
        cluster_near_duplicates(make_documents(spark, rows), SimilarityConfig(1, 90))
    )
    assert [result[doc_id]["component_id"] for doc_id in (1, 2, 3, 4)] == [1, 1, 3, 4]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long = random_text("long", 100_000)
    short = random_text("short", 40)
    rows = [
        (9, long),
        (-4, apply_random_edits(long, 1, 500)),
        (1, short),
        (1, short),
        (2, short),
        (None, short),
    ]
    rows += [
        (None, None),
        (3, None),
        (4, None),
        (5, ""),
        (6, "one text"),
        (6, "another text"),
    ]
    deduped = collect_dicts(
        drop_near_duplicates(with_conflicting_columns(make_documents(spark, rows)))
    )
    assert sorted(str(row["doc_id"]) for row in deduped) == [
        "-4",
        "1",
        "3",
        "4",
        "5",
        "6",
        "None",
        "None",
    ]
    assert has_conflicting_columns(deduped)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(drop_near_duplicates(make_documents(spark, []))) == []
