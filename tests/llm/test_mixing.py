"""Test the mixture exponent search and how closely sampling matches the token quotas."""

import math
from collections import Counter

import pytest

from quotelake.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tests.llm.corpus import (
    make_documents,
    has_conflicting_columns,
    physical_plan,
    random_text,
    collect_dicts,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import make_df, values


def weights(spark, config):
    sources = make_df(
        spark, [{"tokens": n} for n in (10_000, 90_000, 900_000)], "tokens bigint"
    )
    return sorted(
        collect_dicts(compute_source_weights(sources, config)),
        key=lambda row: row["tokens"],
    )


def test_exponent_meets_entropy_target(spark):
    rows = weights(spark, MixtureConfig(target_entropy=0.7, max_epochs=100))
    assert -sum(
        row["weight"] * math.log(row["weight"], 3) for row in rows
    ) == pytest.approx(0.7, abs=1e-6)
    assert rows[2]["weight"] / rows[1]["weight"] == pytest.approx(
        10 ** rows[0]["exponent"]
    )


def test_max_epochs_limits_upsampling(spark):
    rows = weights(spark, MixtureConfig(max_epochs=3, budget_share=0.5))
    assert rows[0]["quota"] == 30_000
    assert sum(row["quota"] for row in rows) == pytest.approx(500_000, abs=2)


@pytest.mark.parametrize(("target", "exponent"), [(0.1, 1.0), (1.0, 0.0)])
def test_exponent_is_clamped_between_zero_and_one(spark, target, exponent):
    assert (
        weights(spark, MixtureConfig(target_entropy=target, max_epochs=100))[0][
            "exponent"
        ]
        == exponent
    )


def test_sources_fill_quotas_evenly_across_documents_and_schedule(spark):
    sources = ["hot"] * 1500 + ["warm"] * 400 + [None] * 200
    rows = [
        (i, random_text(i, 1 + i % 9), "en", source) for i, source in enumerate(sources)
    ]
    config = MixtureConfig(max_epochs=4, blocks_per_source=64)
    mixed = mix_sources(make_documents(spark, rows), config)
    assert "Python" not in physical_plan(mixed)
    sampled = collect_dicts(mixed)
    quota = round(sum(len(row[1].split()) for row in rows) / 3)
    doc_counts = Counter(row["doc_id"] for row in sampled)
    assert len({(row["doc_id"], row["epoch"]) for row in sampled}) == len(sampled)
    for source, expected_counts in (("hot", {0, 1}), ("warm", {1, 2}), (None, {3, 4})):
        source_samples = [
            (row["progress"], len(row["text"].split()))
            for row in sampled
            if row["source"] == source
        ]
        assert quota - 9 < sum(size for _, size in source_samples) <= quota
        assert sum(
            size for progress, size in source_samples if progress < 0.5
        ) == pytest.approx(quota / 2, rel=0.1)
        assert {
            doc_counts[row[0]] for row in rows if row[3] == source
        } == expected_counts

    with disable_broadcast_joins(spark):
        rerun = mix_sources(make_documents(spark, rows[::-1]).coalesce(1), config)
    assert values(rerun, "doc_id", "epoch") == values(mixed, "doc_id", "epoch")


def test_proportional_mixture_keeps_all_rows_with_tokens(spark):
    rows = [
        (1, "a", None, "s"),
        (1, "a", None, "s"),
        (None, "b"),
        (2, None, None, "t"),
        (3, ""),
        (4, "c " * 10**6),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).selectExpr(
        "*", "'old' AS epoch"
    )
    sampled = collect_dicts(mix_sources(docs, MixtureConfig(target_entropy=0)))
    assert sorted((str(row["doc_id"]), row["epoch"]) for row in sampled) == [
        ("1", 0),
        ("1", 0),
        ("4", 0),
        ("None", 0),
    ]
    assert has_conflicting_columns(sampled)
    assert collect_dicts(mix_sources(make_documents(spark, []))) == []


def test_duplicate_rows_are_sampled_together_and_count_toward_quota(spark):
    rows = [(i, "two words", None, "s") for i in range(10)] * 50
    config = MixtureConfig(max_epochs=1, budget_share=0.45, blocks_per_source=1)
    doc_counts = Counter(
        row["doc_id"]
        for row in collect_dicts(mix_sources(make_documents(spark, rows), config))
    )
    assert list(doc_counts.values()) == [50] * 4


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(max_epochs=1, budget_share=2)
