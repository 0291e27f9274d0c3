"""Tests for the published views and their quality checks, using a small hand-verifiable dataset."""

from datetime import date

import pytest

from quotelake.analytics.charts import get_current_quotes, get_ranked_listing
from quotelake.quality import history as checks
from tests.support import history, make_snapshot, values

COLUMNS = (
    "rank",
    "symbol",
    "price_usd",
    "change_percent24_hr",
    "market_cap_usd",
    "source_file",
)
SNAPSHOT_ROWS = [
    make_snapshot(asset, timestamp, **dict(zip(COLUMNS, column_values, strict=True)))
    for asset, timestamp, *column_values in [
        ("alpha", "2026-03-08T23:59:59", 1, "ALP", 10.0, 1.5, 1e11, "a1"),
        ("alpha", "2026-03-09T01:30:00", 1, "ALP", 9.0, -0.01, 1e11 - 1, "a2"),
        ("beta", "2026-03-08T12:00:00", 2, "BET", 5.0, 0.0, 1e10, "b1"),
        ("beta", "2026-03-09T12:00:00", None, None, *[float("nan")] * 3, "b2"),
        ("gamma", "2026-03-09T12:00:00", 3, "GAM", 2.0, 2.0, 1e10 - 1, "g1"),
        ("gamma", "2026-03-09T12:00:00", 3, "GAM", 3.0, -2.0, 1e9, "g2"),
        ("delta", "2026-03-01T00:00:00", 4, "DEL", -1.0, -0.0, 1e9 - 1, "d1"),
        ("delta", None, 4, "DEL", 1.0, 1.0, 1.0, "d2"),
        (None, "2026-03-09T12:00:00", 5, "UNK", 1.0, 1.0, 0.0, "n1"),
    ]
]


@pytest.fixture
def published(spark, lake):
    lake.history.append(history(spark, SNAPSHOT_ROWS))
    lake.publish_views()
    return lake


def test_latest_view_returns_latest_record_per_asset(spark, published):
    latest_df = spark.table(published.latest_view)
    columns = (
        "arquivo_ref",
        "dt_referencia",
        "status_preco",
        "classificacao_market_cap",
    )
    assert values(latest_df, *columns) == [
        ("a2", date(2026, 3, 9), "DOWN", "LARGE CAP"),
        ("b2", date(2026, 3, 9), "STABLE", "SMALL CAP"),
        ("d1", date(2026, 3, 1), "STABLE", "SMALL CAP"),
        ("g2", date(2026, 3, 9), "DOWN", "MID CAP"),
        ("n1", date(2026, 3, 9), "UP", "SMALL CAP"),
    ]
    assert values(checks.latest_view_counts(latest_df)) == [(5, 4, 1, 1)]


def test_views_include_appended_rows_after_schema_evolution(spark, published):
    assert spark.table(published.history_view).count() == len(SNAPSHOT_ROWS)
    new_df = history(spark, [make_snapshot("alpha", "2026-03-10", source_file="a3")])
    published.history.append(new_df.withColumn("tier", new_df["id"]))
    assert spark.table(published.history_view).count() == len(SNAPSHOT_ROWS) + 1
    assert ("a3",) in values(
        spark.newSession().table(published.latest_view), "arquivo_ref"
    )


def test_reconcile_views_detects_inconsistent_views(spark, published):
    table_df = published.history.read()
    latest_df = spark.table(published.latest_view)
    history_df = spark.table(published.history_view)

    def get_invalid_ids(latest_view, history_view):
        reconciliation_df = checks.reconcile_views(table_df, latest_view, history_view)
        return values(reconciliation_df.filter("NOT is_valid"), "id")

    stale_df = latest_df.filter("arquivo_ref != 'a2'").union(
        history_df.filter("arquivo_ref IN ('a1', 'g1')")
    )
    assert get_invalid_ids(latest_df, history_df) == []
    assert get_invalid_ids(stale_df, history_df) == [("alpha",), ("gamma",)]
    assert get_invalid_ids(latest_df, history_df.filter("cod_id IS NOT NULL")) == [
        (None,)
    ]


def test_ranked_listing_sorts_null_ranks_first(spark):
    listing = values(
        get_ranked_listing(history(spark, SNAPSHOT_ROWS)), "list_position", "symbol"
    )
    assert listing == list(enumerate([None, "ALP", "GAM", "DEL", "UNK"], start=1))


def test_status_filter_matches_only_latest_records(spark):
    df = history(spark, SNAPSHOT_ROWS)
    assert values(get_current_quotes(df, df, ["UP"]), "id") == []
    assert values(get_current_quotes(df, df, ["DOWN"]), "id") == [
        ("alpha",),
        ("gamma",),
    ]
