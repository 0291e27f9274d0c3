"""Test shard balance, ordering and slot assignment in the histogram sort."""

from collections import defaultdict

from pyspark.sql.functions import col, lit

from quotelake.llm.sharding import shard_by_bytes
from quotelake.session import session_settings
from tests.llm.corpus import (
    make_documents,
    has_conflicting_columns,
    physical_plan,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import values


def collect_shards(df):
    """Collect each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(collect_dicts(df), key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_splits_only_large_duplicate_groups_across_shards(spark):
    texts = [random_text(i // 2, 1 + i // 2 % 20) for i in range(4000)]
    texts += [random_text("hot", 10)] * 2000 + [random_text("largest", 60)]
    shards = collect_shards(shard_by_bytes(make_documents(spark, enumerate(texts)), 12))
    sizes = [sum(len(row["text"]) + 16 for row in rows) for rows in shards.values()]
    assert sum(map(len, shards.values())) == len(texts) and list(shards) == list(
        range(12)
    )
    assert max(abs(size - sum(sizes) / 12) for size in sizes) <= len(texts[-1]) + 16

    shards_by_text = defaultdict(set)
    for shard, rows in shards.items():
        for row in rows:
            shards_by_text[row["text"]].add(shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [random_text("hot", 10)]


def test_sorts_by_custom_key_with_skewed_distribution(spark):
    keys = [
        -(2**63),
        *range(-50, 400),
        *(2**power for power in range(14, 62)),
        2**63 - 1,
    ]
    shards = collect_shards(
        shard_by_bytes(
            make_documents(spark, [(key, "") for key in keys]), 5, 0, col("doc_id")
        )
    )
    assert [[row["doc_id"] for row in rows] for rows in shards.values()] == [
        keys[start : start + 100] for start in range(0, 500, 100)
    ]


def test_multiple_tasks_per_shard_preserve_assignments_with_one_shuffle(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "repeat('a', int(id % 37)) AS text"
    )
    expected = values(shard_by_bytes(docs, 4))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        sharded = shard_by_bytes(docs, 4)
        plan = physical_plan(sharded)
        assert values(sharded) == expected
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_assigns_all_edge_case_rows_to_shards(spark):
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, "same"),
        (2, "same"),
        (3, "x" * 5_000_000),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumns(
        {"Shard": lit("old"), "slot": lit(-1)}
    )
    assigned = [
        row
        for shard_rows in collect_shards(shard_by_bytes(docs, 8)).values()
        for row in shard_rows
    ]
    assert len(assigned) == len(rows) and has_conflicting_columns(assigned)
    assert collect_dicts(shard_by_bytes(make_documents(spark, []), 8)) == []
