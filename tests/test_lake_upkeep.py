"""Tests for new keys, custom locations, file compaction, validated loads and micro-batches.

All API responses are synthetic.
"""

import os
from dataclasses import fields
from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from quotelake.operators.joins import salted_join
from quotelake.plans import gates
from quotelake.plans.layers import compact_layers
from quotelake.session import session_settings
from quotelake.sinks.tables import id_bucket
from quotelake.streaming import ingest, quotes
from tests.support import (
    FILES_SCHEMA,
    RESPONSES_SCHEMA,
    at,
    list_data_files,
    make_response_body,
    make_df,
    history,
    make_snapshot,
    values,
)


def make_response(response_id, time, *records):
    request_fields = {
        "asset_id_param": "007",
        "run_id": 1,
        "attempt_no": 1,
        "page_no": response_id,
    }
    return {
        "response_id": response_id,
        "status": 200,
        "body": make_response_body(*records),
        "fetched_at": at(time),
        **request_fields,
    }


def raw_files(spark, time, **records):
    rows = [
        {
            "file_path": f"raw/{name}.json",
            "file_text": make_response_body(record),
            "modified_at": at(time),
        }
        for name, record in records.items()
    ]
    return make_df(spark, rows, FILES_SCHEMA)


def corrupt_files(paths):
    """Zero out files, preserving size and timestamps, so any job that reads them fails."""
    assert paths
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_validate_and_load_is_idempotent(spark, lake):
    snapshots = [
        make_snapshot(asset_id, "2026-04-01", symbol="S", price_usd=price)
        for asset_id, price in (
            ("a", 1.0),
            ("b", 2.0),
            ("b", 2.0),
            ("c", 0.0),
            ("d", None),
        )
    ]
    lake.history.append(history(spark, snapshots[:1]))
    for _ in range(2):
        gates.validate_and_load(history(spark, snapshots), lake)
        assert values(spark.table(lake.history_view), "cod_id") == [("a",), ("b",)]
        assert values(lake.quarantine("snapshots").read(), "id", "reason") == [
            ("a", "already_loaded"),
            ("b", "duplicate"),
            ("c", "suspicious"),
            ("d", "missing_value"),
        ]


def test_quarantine_replay_releases_valid_documents_and_loads_them_once(spark, lake):
    responses_df = make_df(
        spark,
        [
            make_response(1, "2026-04-01", {"id": "a", "tier": "x"}),
            make_response(2, "2026-04-01"),
        ],
        RESPONSES_SCHEMA,
    )
    documents_df = gates.union_raw_documents(
        responses_df, raw_files(spark, "2026-04-02", one={"id": "b"})
    )
    gates.load_raw_documents(documents_df, lake, rule=lit("on_hold"))
    assert lake.history.read().isEmpty()
    for _ in range(2):
        gates.replay_quarantined_documents(lake)
        assert values(lake.history.read(), "id", "tier") == [("a", "x"), ("b", None)]
        assert values(lake.quarantine("documents").read(), "reason") == [
            ("no_records",)
        ]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    pages_df = spark.range(1_000).selectExpr(
        "id AS response_id", "id DIV 1000 AS run_id"
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_conf | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_join(
            pages_df, spark.range(1).toDF("run_id"), ["run_id"], "inner", "response_id"
        )
        assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < (
            250,
        )


def test_later_raw_file_batch_does_not_read_old_history(spark, lake):
    for day in (1, 2):
        lake.history.append(
            history(
                spark,
                [make_snapshot("a", f"2026-01-0{day}", source_file=f"old{day}.json")],
            )
        )
    ingest.load_raw_file_batch(
        raw_files(spark, "2026-04-01", first={"id": "b"}), lake, 0
    )
    corrupt_files(list_data_files(f"{lake.history.location}/ingestion_date=2026-01-01"))
    lake.history.append(
        history(spark, [make_snapshot("a", "2026-01-03", source_file="since.json")])
    )

    records = {
        "old1": {"id": "skipped"},
        "since": {"id": "skipped"},
        "second": {"id": "c"},
    }
    ingest.load_raw_file_batch(raw_files(spark, "2026-04-02", **records), lake, 1)
    assert values(
        lake.history.read().filter("ingestion_date > '2026-02-01'"), "id"
    ) == [("b",), ("c",)]


def test_merging_one_quote_reads_only_its_bucket(spark, lake):
    def make_quotes(num_assets, price):
        df = spark.range(num_assets).selectExpr(
            "string(id) AS id", f"{price}D AS price_usd"
        )
        return df.withColumn("bucket", id_bucket(buckets=quotes.QUOTE_BUCKETS))

    table = quotes.current_quotes_table(lake)
    quotes.merge_quotes(make_quotes(200, 1), lake, 0)
    (bucket,) = table.partitions_of(make_quotes(1, 2))
    corrupt_files(
        list_data_files(table.location)
        - list_data_files(f"{table.location}/bucket={bucket}")
    )
    quotes.merge_quotes(make_quotes(1, 2), lake, 1)
    prices = dict(
        values(table.read().filter(table.within([bucket])), "id", "price_usd")
    )
    assert prices.pop("0") == 2 and set(prices.values()) == {1}


def test_status_batch_does_not_read_daily_rows_from_other_months(spark, lake):
    def process_batch(time, change):
        snapshot_df = history(
            spark, [make_snapshot("a", time, change_percent24_hr=change)]
        )
        columns = (
            "id",
            "ingestion_timestamp",
            "change_percent24_hr",
            "ingestion_date AS reference_date",
        )
        quotes.revise_status_changes(snapshot_df.selectExpr(*columns), lake, 0)

    process_batch("2026-01-05", 1.0)
    corrupt_files(
        list_data_files(lake.root)
        - list_data_files(lake.path("tables/status_month_ends"))
    )
    process_batch("2026-03-05", -1.0)
    changes_df = quotes.status_changes_table(lake).read()
    assert values(changes_df, "previous_at", "to_status") == [
        (at("2026-01-05"), "DOWN")
    ]
