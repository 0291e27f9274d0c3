"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.functions import count

from quotelake.operators.records import files_to_documents, extract_typed_records
from quotelake.queries.catalog import all_queries
from quotelake.schemas import BULK_TO_HISTORY
from quotelake.session import session_settings
from quotelake.sources.datasets import read_dataset
from tests.support import history, make_snapshot


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Yield a function returning the plan of a DataFrame or named query, with auto-broadcast off."""

    def explain(query):
        if isinstance(query, str):
            query = all_queries()[query](spark, str(data_root / "sf0.001"))
        capsys.readouterr()
        query.explain()
        return capsys.readouterr().out

    explain_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, explain_conf):
        yield explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("history_view", 0),
        ("history_time_parts", 0),
        ("suspicious_values", 0),
        ("request_plan", 0),
        ("refined_file_audit", 0),
        ("latest_view", 1),
        ("market_cap_mismatches", 1),
        ("recency_rank", 1),
        ("price_spikes", 1),
        ("frozen_quotes", 1),
        ("price_trend_signals", 1),
        ("rolling_price_stats", 2),
        ("max_drawdown", 2),
        ("volume_surges", 2),
    ],
)
def test_shuffle_budget(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


@pytest.mark.parametrize("name", ["latest_view", "top_movers"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(name))


def test_price_queries_prune_columns_and_push_down_filters(plan_of):
    plan = plan_of("daily_candles")
    assert (
        "ReadSchema: struct<id:string,price_usd:double,ingestion_timestamp:timestamp>"
        in plan
    )
    assert "GreaterThan(price_usd,0.0)" in plan


def test_irrelevant_tie_breaker_columns_are_pruned(plan_of):
    assert "explorer" not in plan_of("market_overview")


def test_documents_are_parsed_once(spark, data_root, plan_of):
    files_df = read_dataset(spark, str(data_root / "sf0.001"), "raw_files")
    assert (
        plan_of(extract_typed_records(files_to_documents(files_df))).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["recency_rank", "price_spikes", "frozen_quotes", "ranked_listing"]
)
def test_windows_over_snapshots_are_sliced(plan_of, small_slices, name):
    windows = [line for line in plan_of(name).splitlines() if "- Window [" in line]
    assert any("_slice" in line for line in windows)
    assert all("_slice" in line or "row_number()" in line for line in windows)


@pytest.mark.parametrize(
    "name",
    [
        "stale_assets",
        "latest_as_of_each_day",
        "market_beta",
        "reported_change_check",
        "raw_preview",
    ],
)
def test_no_nested_loop_joins_or_python_udfs(plan_of, small_slices, name):
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|InPandas", plan_of(name))


def test_date_filter_prunes_partitions(spark, lake, plan_of):
    lake.history.append(
        history(spark, [make_snapshot("a", f"2026-01-0{day}") for day in (1, 2)])
    )
    filtered_df = lake.history.read().where(lake.history.within({"2026-01-02"}))
    assert re.search(r"PartitionFilters: \[.*2026-01-02", plan_of(filtered_df))
    assert filtered_df.agg(count("*")).first()[0] == 1


@pytest.mark.parametrize(
    "name", ["price_spikes", "frozen_quotes", "price_trend_signals"]
)
def test_shuffle_budget_of_sliced_plans(spark, data_root, plan_of, name):
    result_df = all_queries()[name](spark, str(data_root / "sf0.1"))
    # Run the query first, since only the executed plan shows which exchanges are reused.
    result_df.toArrow()
    plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert "_slice" in plan and plan.count("- Exchange") <= 4


def test_history_views_and_upsert_lookup_prune_date_partitions(spark, lake, plan_of):
    df = history(spark, [make_snapshot("a", f"2026-01-0{day}") for day in (1, 2)])
    lake.history.append(df)
    lake.bulk_history.append(
        df.withColumnsRenamed({v: k for k, v in BULK_TO_HISTORY.items()})
    )
    lake.publish_views()
    lake.publish_bulk_views()
    views = map(spark.table, (lake.history_view, lake.bulk_history_view))
    partition_filter = lake.history.on_days_of(
        history(spark, [make_snapshot("b", "2026-01-02T23:59")])
    )
    for filtered_df in (
        lake.history.read().where(partition_filter),
        *(view.where("dt_referencia = '2026-01-02'") for view in views),
    ):
        assert re.search(r"PartitionFilters: \[[^\]]*2026-01-02", plan_of(filtered_df))
        assert filtered_df.count() == 1
