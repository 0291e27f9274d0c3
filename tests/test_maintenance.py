"""Tests that maintenance jobs run in place, rewrite only affected data and are idempotent."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from quotelake.analytics.estimates import estimate_distinct_assets_per_period
from quotelake.plans import derived_tables, maintenance
from quotelake.session import session_settings
from tests.support import (
    FILES_SCHEMA,
    at,
    list_data_files,
    make_response_body,
    make_df,
    history,
    make_snapshot,
    values,
)

# The second row is timestamped just before midnight but stored in the next day's partition.
STORED_ROWS = [
    make_snapshot("a", "2026-01-01T10:00", source_file="one.json", price_usd=1.0),
    make_snapshot(
        "a", "2026-01-01T23:59", price_usd=2.0, ingestion_date=date(2026, 1, 2)
    ),
    *[make_snapshot("b", "2026-03-01T10:00", source_file="two.json", price_usd=3.0)]
    * 2,
    make_snapshot(None, None, price_usd=4.0),
]
BATCH_ROWS = [
    make_snapshot("a", "2026-01-01T23:59", price_usd=20.0),
    make_snapshot(None, None, price_usd=40.0),
    make_snapshot("c", "2026-01-01T12:00", price_usd=5.0),
    make_snapshot("c", "2026-01-01T12:00", price_usd=6.0),
]
RAW_FILE_ROW = {
    "file_path": "raw/b/2026/03/02/two.json",
    "file_text": make_response_body({"id": "b", "priceUsd": "30"}),
    "modified_at": at("2026-03-02"),
}

MAINTENANCE_JOBS = {
    "merge": (
        lambda lake: maintenance.insert_new_snapshots(
            history(lake.spark, BATCH_ROWS), lake.history
        ),
        [1, 2, 3, 3, 4, 6],
    ),
    "upsert": (
        lambda lake: maintenance.apply_corrections(
            history(lake.spark, BATCH_ROWS), lake.history
        ),
        [1, 3, 3, 6, 20, 40],
    ),
    "backfill": (
        lambda lake: maintenance.backfill(
            make_df(lake.spark, [RAW_FILE_ROW], FILES_SCHEMA), lake
        ),
        [1, 2, 4, 30],
    ),
    "compact": (lambda lake: maintenance.compact(lake.history), [1, 2, 3, 4]),
    "thin": (lambda lake: maintenance.thin(lake.history), [2, 3, 3, 4]),
}


@pytest.mark.parametrize("name", MAINTENANCE_JOBS)
def test_maintenance_job_is_idempotent(spark, lake, name):
    job, expected_prices = MAINTENANCE_JOBS[name]
    lake.history.append(history(spark, STORED_ROWS))
    job(lake)
    first_run_rows = values(lake.history.read())
    job(lake)
    assert values(lake.history.read()) == first_run_rows
    assert values(lake.history.read(), "price_usd") == [
        (price,) for price in expected_prices
    ]


@pytest.mark.parametrize(
    ("job", "prices"),
    [
        (
            lambda table: maintenance.compact(table, since=date(2026, 1, 2)),
            [1, 2, 3, 4, 9],
        ),
        (maintenance.thin, [2, 3, 3, 4, 9]),
    ],
)
def test_rewrites_deduplicate_across_partitions_and_skip_unaffected_ones(
    spark, lake, job, prices
):
    cross_partition_duplicate = {**STORED_ROWS[1], "ingestion_date": date(2026, 1, 1)}
    rows = [
        *STORED_ROWS,
        cross_partition_duplicate,
        make_snapshot("a", "2025-12-01", price_usd=9.0),
    ]
    lake.history.append(history(spark, rows))
    unaffected_files = list_data_files(
        f"{lake.history.location}/ingestion_date=2025-12-01"
    )
    job(lake.history)
    assert values(lake.history.read(), "price_usd") == [(price,) for price in prices]
    assert unaffected_files and unaffected_files < list_data_files(
        lake.history.location
    )


def test_compaction_splits_large_partition_into_balanced_files_by_id_range(spark, lake):
    ids = ["hot" if i % 2 else f"cold{i}" for i in range(2_000)]
    rows = [
        make_snapshot(asset_id, "2026-01-01", rank=i) for i, asset_id in enumerate(ids)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        maintenance.compact_into(history(spark, rows), lake.history)
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in list_data_files(lake.root)
    )
    assert sum(ids_per_file, []) == sorted(ids)
    assert max(map(len, ids_per_file)) < 800


def test_upsert_latest_overwrites_only_with_newer_rows(spark, lake):
    batch_df = history(spark, [*BATCH_ROWS, make_snapshot("b", "2026-03-02")])
    derived_tables.upsert_latest(history(spark, STORED_ROWS), lake)
    table = derived_tables.upsert_latest(batch_df, lake)
    expected = [
        (None, 4, "kept"),
        ("a", 2, "kept"),
        ("b", None, "updated"),
        ("c", 6, "inserted"),
    ]
    assert values(table.read(), "id", "price_usd", "last_action") == expected
    derived_tables.upsert_latest(batch_df, lake)
    assert values(table.read(), "id", "price_usd") == [row[:2] for row in expected]


def test_refresh_closes_rewrites_only_affected_partitions(spark, lake):
    stored_df = history(spark, STORED_ROWS)
    batch_df = history(spark, BATCH_ROWS)
    table = derived_tables.build_daily_closes(stored_df, lake)
    unaffected_files = list_data_files(f"{table.location}/reference_date=2026-03-01")
    for history_df in (stored_df, stored_df.union(batch_df)):
        derived_tables.refresh_closes(batch_df, history_df, lake)
        assert values(table.read(), "id", "close_usd", "snapshots", "refreshed") == [
            ("a", 20, 2, True),
            ("b", 3, 1, False),
            ("c", 6, 1, True),
        ]
    assert unaffected_files and unaffected_files < list_data_files(table.location)


def test_sketches_handle_late_and_duplicate_batches(spark, lake):
    for rows in (
        STORED_ROWS,
        BATCH_ROWS,
        BATCH_ROWS,
        [make_snapshot("", "2026-01-31")],
    ):
        table = derived_tables.update_asset_sketches(history(spark, rows), lake)
    monthly_df = estimate_distinct_assets_per_period(table.read()).filter(
        "grain = 'month'"
    )
    expected = [(date(2026, 1, 1), 3), (date(2026, 3, 1), 1)]
    assert values(monthly_df, "period_start", "assets") == expected
    assert table.read().count() == 3
