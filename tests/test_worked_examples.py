"""Tests for report queries on small hand-verifiable datasets, covering ties and boundary cases."""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from quotelake.queries.catalog import all_queries
from quotelake.schemas import BULK_SCHEMA, HISTORY_SCHEMA
from tests.support import make_arrow_table, at, make_snapshot, values


def make_timestamp(day, hour=0):
    return at("2026-01-01") + timedelta(days=day - 1, hours=hour)


def make_date(day):
    return make_timestamp(day).date()


def make_daily_snapshots(
    asset, daily_values, column="price_usd", first_day=1, **extra_fields
):
    """Build one midnight snapshot per day, skipping days whose value is None."""
    days = enumerate(daily_values, start=first_day)
    return [
        make_snapshot(asset, make_timestamp(day), **{column: float(x)}, **extra_fields)
        for day, x in days
        if x is not None
    ]


def about(expected):
    return pytest.approx(expected)


@pytest.fixture
def report(spark, tmp_path):
    """Provide a query runner that returns sorted rows, optionally limited to the given columns."""

    def run_query(query_name, rows, *columns, bulk=()):
        pq.write_table(
            make_arrow_table(rows, HISTORY_SCHEMA), tmp_path / "asset_history.parquet"
        )
        pq.write_table(
            make_arrow_table(bulk, BULK_SCHEMA), tmp_path / "bulk_history.parquet"
        )
        return values(all_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def test_stitched_daily_closes_merges_only_non_overlapping_linked_ids(report):
    rows = make_daily_snapshots("a", [1, 2]) + make_daily_snapshots(
        "b", [3, 4], first_day=3, asset_id_param="a"
    )
    rows += make_daily_snapshots("c", [7, 7, 7], asset_id_param="a")
    rows += make_daily_snapshots("d", [9], first_day=12, asset_id_param="b")
    assert report("stitched_daily_closes", rows, "group_id", "close_usd") == [
        *(("a", price) for price in (1, 2, 3, 4)),
        *[("c", 7)] * 3,
        ("d", 9),
    ]


def test_daily_load_report_flags_low_row_count_after_outage(report):
    counts = [10] * 7 + [0] * 4 + [1, 8, 7]
    rows = [
        make_snapshot(str(asset), make_timestamp(day))
        for day, count in enumerate(counts, 1)
        for asset in range(count)
    ]
    states = [
        state
        for _, state in report(
            "daily_load_report", rows, "reference_date", "load_state"
        )
    ]
    assert states == ["normal"] * 7 + ["missing"] * 4 + ["short", "normal", "short"]


def test_market_cap_reports(report):
    rows = make_daily_snapshots(
        "a", [1e9, 1e9 - 1], "market_cap_usd"
    ) + make_daily_snapshots("b", [1e9, 3e9 + 1], "market_cap_usd")
    assert report(
        "market_dominance", rows, "id", "cap_share", "place", "places_gained"
    ) == [
        ("a", about(0.25), 2, -1),
        ("a", 0.5, 1, None),
        ("b", 0.5, 2, None),
        ("b", about(0.75), 1, 1),
    ]
    assert report("band_transitions", rows) == [
        ("a", make_date(2), make_date(1), "MID CAP", "SMALL CAP", 1e9 - 1)
    ]
    assert report("market_overview", rows[::2]) == [
        (make_date(1), band, status, 2, 2e9, 0)
        for band in ("ALL", "MID CAP")
        for status in ("ALL", "STABLE")
    ]


def test_top_movers_limits_to_ten_and_breaks_ties_by_ascending_id(report):
    changes = {
        **dict.fromkeys("abcdefghijk", 1),
        "flat": 0,
        "down": -1,
        "endless": math.inf,
    }
    rows = [
        row
        for asset, change in changes.items()
        for row in make_daily_snapshots(asset, [change], "change_percent24_hr")
    ]
    assert report("top_movers", rows, "price_status", "place", "id") == [
        ("DOWN", 1, "down"),
        *(("UP", rank, asset) for rank, asset in enumerate("abcdefghij", 1)),
    ]


def test_cap_weighted_index_excludes_price_ratios_above_five(report):
    rows = make_daily_snapshots(
        "a", [1, None, 5], market_cap_usd=1.0
    ) + make_daily_snapshots("b", [2, None, 2], market_cap_usd=3.0)
    rows += make_daily_snapshots("c", [1, None, 5.01], market_cap_usd=9.0)
    assert report("cap_weighted_index", rows) == [
        (make_date(1), 0, 1, 100),
        (make_date(3), 2, 2, about(200)),
    ]


def test_max_drawdown_starts_at_earliest_peak(report):
    rows = make_daily_snapshots("a", [4, 4, 1, 1, 4]) + make_daily_snapshots(
        "b", [1, 1, 2]
    )
    assert report("max_drawdown", rows) == [
        ("a", 0.75, make_date(1), make_date(3), make_date(5)),
        ("b", 0, None, None, None),
    ]


def test_lookback_and_rolling_windows_use_calendar_days(report):
    rows = make_daily_snapshots("a", [1, 2, 8, *[None] * 5, 4])
    assert report("period_performance", rows) == [
        ("a", make_timestamp(9), 4, -0.5, 1, None, 3)
    ]
    assert report("rolling_price_stats", rows)[-1] == (
        "a",
        make_date(9),
        4,
        None,
        6,
        3.75,
        about(math.log(2) / 2**0.5),
    )


def test_volume_surge_requires_seven_prior_days_and_three_times_median(report):
    rows = make_daily_snapshots("a", [1, 2, 3, 4, 5, 6, 99, 12, 13], "volume_usd24_hr")
    assert report("volume_surges", rows) == [("a", make_date(8), 12, 4, 3)]


def test_market_beta_requires_fourteen_paired_returns(report):
    prices = [1, 2] * 7 + [1]
    rows = make_daily_snapshots("orvanth", prices) + make_daily_snapshots(
        "double", [x * x for x in prices]
    )
    rows += make_daily_snapshots("flat", [1] * 15) + make_daily_snapshots(
        "young", prices[:14]
    )
    assert report("market_beta", rows) == [
        ("double", 14, about(2), about(1)),
        ("flat", 14, 0, None),
        ("orvanth", 14, about(1), about(1)),
    ]


def test_deduplicates_same_timestamp_quotes_keeping_highest_price(report):
    quotes = [(1, 1.0), (1, 3.0), (2, 9.0), (23, 2.0), (23, 4.0)]
    rows = [
        make_snapshot("orvanth", make_timestamp(1, hour), price_usd=price)
        for hour, price in quotes
    ]
    assert report("daily_candles", rows) == [("orvanth", make_date(1), 3, 9, 3, 4, 3)]
    assert report("compare_assets", rows) == [(make_date(1), 4, None, None, None, None)]
    assert report("asset_time_series", rows, "grain", "price_usd", "snapshots") == [
        ("day", 4, 3),
        *(("hour", price, 1) for price in (3, 4, 9)),
    ]
    time_columns = ("reference_datetime", "reference_hour", "local_date")
    assert report("history_time_parts", rows[:1], *time_columns) == [
        (datetime(2026, 1, 1, 1), 1, date(2025, 12, 31))
    ]


def test_detects_price_spikes_and_frozen_quotes_at_thresholds(report):
    rows = make_daily_snapshots("a", [1, 5, 1, 1, 1, 4.9, 1, 1, 50])
    assert report("price_spikes", rows) == [("a", make_timestamp(2), 5, 1, 1)]
    assert report("frozen_quotes", rows) == [
        ("a", make_timestamp(3), make_timestamp(5), 1, 3)
    ]


def test_market_cap_mismatches_uses_one_percent_tolerance(report):
    rows = make_daily_snapshots(
        "a", [98.9, 101.1, 99, 101], "market_cap_usd", price_usd=10.0, supply=10.0
    )
    assert report("market_cap_mismatches", rows) == [("a", 4, 2, make_timestamp(2))]


def test_reported_change_check_uses_baseline_24_to_25_hours_earlier(report):
    rows = make_daily_snapshots("a", [1]) + [
        make_snapshot(
            "a", make_timestamp(1, hour), price_usd=2.0, change_percent24_hr=change
        )
        for hour, change in ((23, 0.0), (24, 98.0), (25, 97.0), (26, 0.0))
    ]
    assert report("reported_change_check", rows) == [
        ("a", make_timestamp(1, 25), make_timestamp(1), 97, 100)
    ]


def test_reconciles_bulk_quotes_with_history(report):
    rows = make_daily_snapshots("a", [2])
    bulk_rows = [
        make_snapshot("a", make_timestamp(1, hour), priceusd=3.0)
        for hour in (0, 24, 25, 25)
    ]
    assert report(
        "path_price_agreement",
        rows,
        "ingestion_timestamp",
        "price_ratio",
        bulk=bulk_rows,
    ) == [
        (make_timestamp(1), 1.5),
        (make_timestamp(1, 24), 1.5),
        (make_timestamp(1, 25), None),
    ]
    assert report("unify_histories", rows, "price_usd", bulk=bulk_rows) == [
        (2,),
        (3,),
        (3,),
        (3,),
    ]
    assert report("repeated_bulk_loads", rows, bulk=bulk_rows) == [
        (make_timestamp(1, 25), 2, 1, 2)
    ]


def test_reports_missing_days_and_stale_assets(report):
    rows = (
        make_daily_snapshots("a", [1, None, None, 2])
        + make_daily_snapshots("b", [3], first_day=3)
        + make_daily_snapshots("c", [4], first_day=2)
    )
    assert report("missing_days", rows) == [("a", make_date(2), make_date(3), 2)]
    assert report("stale_assets", rows) == [("c", make_timestamp(2), 48)]
    assert report("latest_as_of_each_day", rows[:3], "price_usd", "age_days") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
        (3, 0),
        (3, 1),
    ]


def test_reports_symbol_collisions_identity_groups_and_most_polled_assets(report):
    rows = (
        make_daily_snapshots("a", [1], symbol=" x")
        + make_daily_snapshots("b", [1], symbol="X", asset_id_param="c") * 2
    )
    rows += make_daily_snapshots("c", [1], symbol="Y", asset_id_param="d") * 197
    assert report("symbol_collisions", rows) == [("a", "X", 2), ("b", "X", 2)]
    assert report("asset_identity_groups", rows) == [
        ("a", "a", 1),
        *((asset, "b", 3) for asset in "bcd"),
    ]
    assert report("most_polled_assets", rows) == [("b", 2), ("c", 197)]


def test_rank_disagreements_assigns_same_position_to_tied_ranks(report):
    rank_and_cap_by_asset = {"a": (1, 9), "b": (5, 7), "c": (5, 8), "d": (40, 1)}
    rows = [
        make_snapshot(asset, make_timestamp(1), rank=rank, market_cap_usd=float(cap))
        for asset, (rank, cap) in rank_and_cap_by_asset.items()
    ]
    assert report("rank_disagreements", rows) == [("b", make_date(1), 5, 7, 2, 3, -1)]


def test_quality_and_partition_report_counts(report):
    rows = make_daily_snapshots("a", [0], symbol="") * 2 + make_daily_snapshots(
        None, [math.nan], ingestion_date=make_date(2)
    )
    assert dict(report("quality_report", rows)) == {
        "total_rows": 3,
        "distinct_assets": 1,
        "null_id": 1,
        "null_symbol": 1,
        "null_price_usd": 1,
        "null_ingestion_timestamp": 0,
        "duplicate_snapshots": 1,
        "suspicious_rows": 2,
        "latest_view_rows": 2,
        "history_view_rows": 3,
    }
    assert report("partition_report", rows) == [
        (make_date(1), 2, 0, 1),
        (make_date(2), 1, 1, 0),
    ]
