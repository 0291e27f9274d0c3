"""Tests that streams converge to the batch result regardless of arrival order, restarts or replays."""

import random

import pyarrow.parquet as pq
import pytest
from quotelake.schemas import HISTORY_SCHEMA
from quotelake.streaming import quotes
from tests.support import make_arrow_table, at, make_snapshot, values

STREAMED_TABLES = {
    "stream_response_ingest": "asset_responses",
    "stream_dedupe_snapshots": "processed_batch",
    "stream_latest_per_asset": "asset_history",
    "stream_hourly_candles": "asset_history",
    "stream_status_changes": "asset_history",
    "stream_price_alerts": "processed_batch",
    "stream_quality_counts": "asset_history",
    "stream_failure_episodes": "asset_responses",
}


def test_late_arriving_row_retracts_subsequent_status_change(spark, lake, tmp_path):
    def process_batch(name, *points):
        rows = [
            make_snapshot("a", ts, change_percent24_hr=change) for ts, change in points
        ]
        pq.write_table(
            make_arrow_table(rows, HISTORY_SCHEMA), tmp_path / f"{name}.parquet"
        )
        stream_df = spark.readStream.schema(HISTORY_SCHEMA).parquet(str(tmp_path))
        quotes.follow_statuses(stream_df, lake).awaitTermination()
        return values(
            quotes.status_changes_table(lake).read(), "ingestion_timestamp", "to_status"
        )

    initial_changes = process_batch("first", ("2026-01-01", 1.0), ("2026-02-09", -1.0))
    assert initial_changes == [(at("2026-02-09"), "DOWN")]
    assert process_batch("late", ("2026-01-03", -2.0)) == [(at("2026-01-03"), "DOWN")]
    assert process_batch("fixed", ("2026-01-03", 2.0), ("2026-02-09", 3.0)) == []
