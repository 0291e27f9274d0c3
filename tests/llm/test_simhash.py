"""Test SimHash fingerprints and block-table search against brute-force references."""

import random

import pytest
import xxhash

from quotelake.llm import simhash
from quotelake.llm.simhash import (
    compute_fingerprints,
    find_near_fingerprints,
    with_neighbour_counts,
)
from tests.llm.corpus import (
    make_documents,
    physical_plan,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df, values

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    weighted_hashes = [
        (xxhash.xxh64_intdigest(w, SPARK_HASH_SEED), min(len(w), 12))
        for w in set(text.encode().split())
    ]
    bit_sums = [
        sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def make_fingerprints_df(spark, fingerprints):
    return make_df(
        spark,
        [{"fingerprint": fingerprint} for fingerprint in fingerprints],
        "fingerprint bigint",
    )


def test_fingerprints_match_reference_simhash(spark):
    long_text = random_text(1, 300_000, vocabulary=20_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, "?!"),
        (3, "Été, ÉTÉ: uncharacteristically"),
        (4, long_text),
        (4, long_text),
    ]
    fingerprints_df = compute_fingerprints(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert "Python" not in physical_plan(fingerprints_df)
    assert values(fingerprints_df) == [
        (None, reference_simhash("a b")),
        (1, 0),
        (2, 0),
        (3, reference_simhash("été uncharacteristically")),
        (4, reference_simhash(long_text)),
    ]


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (6, 7)])
def test_block_tables_find_each_neighbour_once(spark, monkeypatch, radius, blocks):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 16)
    rng = random.Random(radius)
    centres = [0] * 200 + [rng.getrandbits(64) for _ in range(30)] * 8
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in centres
    }
    expected = {
        to_signed_int64(fingerprint): sorted(
            to_signed_int64(other)
            for other in fingerprints
            if 0 < (fingerprint ^ other).bit_count() <= radius
        )
        for fingerprint in fingerprints
    }
    neighbours_df = find_near_fingerprints(
        make_fingerprints_df(spark, [*expected, *expected, None]), radius, blocks
    )
    assert dict(values(neighbours_df)) == {
        key: neighbours for key, neighbours in expected.items() if neighbours
    }


def test_exact_duplicates_are_counted_separately_from_neighbours(spark):
    counts_df = with_neighbour_counts(make_fingerprints_df(spark, [0] * 100 + [7, -1]))
    assert values(counts_df) == [(-1, 0, 0), *[(0, 99, 1)] * 100, (7, 0, 1)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(
            with_neighbour_counts(compute_fingerprints(make_documents(spark, [])))
        )
        == []
    )
