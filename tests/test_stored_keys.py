"""Tests that the existing-key lookup builds a broadcast on the driver only for small batches.

All paths and API responses are synthetic.
"""

import re

from pyspark.sql.functions import col, concat, lit, when

from quotelake.operators.joins import not_yet_stored
from quotelake.schemas import RAW_PATH, RECORD_NO
from quotelake.session import materialize
from quotelake.sinks import tables
from quotelake.streaming.ingest import load_raw_file_batch
from tests.support import FILES_SCHEMA, at, make_response_body, make_df, values

# The padded keys total 6 MB of text but compress to almost nothing.
KEYS, PADDING = 6_000, "x" * 1_000


def test_replay_does_not_broadcast_large_batch_keys(spark, lake, monkeypatch, capsys):
    def make_file_row(path, num_records):
        text = make_response_body(*[{"id": "a"}] * num_records)
        return {"file_path": path, "file_text": text, "modified_at": at("2026-04-01")}

    def anti_join_and_explain(*args):
        missing_df = not_yet_stored(*args)
        missing_df.explain()
        return missing_df

    loaded_path = f"raw/{PADDING}/a.json"
    late_path = "raw/b.json"
    load_raw_file_batch(
        make_df(spark, [make_file_row(loaded_path, KEYS)], FILES_SCHEMA), lake, 0
    )
    monkeypatch.setattr(tables, "not_yet_stored", anti_join_and_explain)
    load_raw_file_batch(
        make_df(
            spark,
            [make_file_row(loaded_path, KEYS), make_file_row(late_path, 1)],
            FILES_SCHEMA,
        ),
        lake,
        0,
    )

    join_strategies = re.findall(
        rf"(\w+Join) \[coalesce\({RAW_PATH}", capsys.readouterr().out
    )
    assert set(join_strategies) == {"SortMergeJoin"}
    expected = [
        (late_path, 0),
        *((loaded_path, record_no) for record_no in range(KEYS)),
    ]
    assert values(lake.history.read(), RAW_PATH, RECORD_NO) == expected


def test_large_batch_uses_null_safe_join_on_distinct_keys(spark, capsys):
    def make_keys(start):
        key = when(col("id") < KEYS, concat(lit(PADDING), col("id").cast("string")))
        return materialize(spark.range(start, 2 * KEYS).select(key.alias("key")))

    missing_df = not_yet_stored(make_keys(0).distinct(), make_keys(1), ["key"])
    missing_df.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    # Each scan feeds directly into an aggregate, so null keys are deduplicated before any join.
    operators = " ".join(re.findall("Join|Aggregate|FileScan", plan))
    assert operators.count("Aggregate FileScan") == operators.count("FileScan") > 0
    assert values(missing_df) == [(f"{PADDING}0",)]


def test_small_batch_uses_broadcast_join(spark, capsys):
    missing_df = not_yet_stored(
        spark.range(3), materialize(spark.range(1, KEYS)), ["id"]
    )
    missing_df.explain()
    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {"BroadcastHashJoin"}
    assert values(missing_df) == [(0,)]
    assert not_yet_stored(spark.range(0), spark.range(3), ["id"]).isEmpty()
