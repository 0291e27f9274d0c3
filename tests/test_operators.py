"""Tests that skew-resistant operators match brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby
from statistics import median

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, when

from quotelake.operators import slices as scans
from quotelake.operators.components import find_component_roots
from quotelake.operators.joins import not_yet_stored, with_group_aggregate
from quotelake.operators.medians import compute_exact_medians
from quotelake.operators.records import extract_nested_fields
from quotelake.operators.series import (
    as_of_join,
    exponential_moving_averages,
    find_consecutive_runs,
)
from quotelake.operators.slices import SLICE_COLUMN, Slices
from quotelake.operators.snapshots import count_duplicates, with_recency_rank
from quotelake.quality.layers import profile_record_keys
from tests.support import FILES_SCHEMA, at, make_df, history, make_snapshot, values

START_TIME = at("2020-01-01")
SKEWED_KEYS = ["hot"] * 4 + ["cold", None]


def generate_skewed_series(seed, size, span_hours, choices):
    """Generate sorted (timestamp, value) points per key, skewed toward one hot key."""
    rng = random.Random(seed)
    series = defaultdict(list)
    for hour in sorted(rng.sample(range(span_hours), size)):
        series[rng.choice(SKEWED_KEYS)].append(
            (START_TIME + timedelta(hours=hour), rng.choice(choices))
        )
    return series


def make_points_and_slices(spark, series):
    rows = [
        {"key": key, "at": t, "value": v}
        for key, points in series.items()
        for t, v in points
    ]
    points_df = make_df(spark, rows, "key string, at timestamp, value double")
    slices = Slices.plan(points_df, ["key"], ["at"])
    assert slices.cut_count > 3
    return points_df, slices


@given(
    st.lists(
        st.tuples(st.sampled_from(SKEWED_KEYS), st.none() | st.integers(0, 9)),
        min_size=30,
    )
)
def test_sliced_scans_match_sequential_scan_per_key(spark, small_slices, items):
    rows = [
        {"key": key, "place": i, "value": value} for i, (key, value) in enumerate(items)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        group = [row for row in rows if row["key"] == key]
        for row_num, row in enumerate(group, start=1):
            non_nulls = [r["value"] for r in group[:row_num] if r["value"] is not None]
            lag = group[row_num - 2]["place"] if row_num > 1 else None
            lead = group[row_num]["place"] if row_num < len(group) else None
            expected.append(
                (
                    row["place"],
                    row_num,
                    len(group),
                    lag,
                    lead,
                    (non_nulls or [None])[-1],
                )
            )

    df = make_df(spark, rows, "key string, place int, value int")
    scanned_df = Slices.plan(df, ["key"], ["place"]).scan(
        df,
        number=scans.row_number(),
        size=scans.total_sum(lit(1)),
        before=scans.lag_struct("place"),
        after=scans.lead_struct("place"),
        known=scans.last_non_null("value"),
    )
    columns = ("place", "number", "size", "before.place", "after.place", "known")
    assert values(scanned_df.select(*columns).toDF(*"abcdef")) == sorted(expected)


def test_hot_key_burst_is_split_into_balanced_slices(spark):
    row_id = col("id")
    df = spark.range(600_000).select(
        when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 1000).cast("string"))
        .alias("key"),
        timestamp_micros(
            when(row_id % 3 == 0, row_id).otherwise(row_id * 10**7)
        ).alias("at"),
    )
    slices = Slices.plan(df, ["key"], ["at"])
    max_slice_size = (
        slices.assign(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(slices.heavy_keys) == 1
    assert max_slice_size < 600_000 / 10


def test_recency_rank_has_no_gaps_with_thousands_of_duplicates(spark, small_slices):
    rows = [make_snapshot("a", "2026-01-02", rank=1)] * 3_500
    rows += [make_snapshot("a", "2026-01-03", rank=2), make_snapshot("a", None, rank=3)]
    ranked_rows = values(
        with_recency_rank(history(spark, rows), ["rank"]), "recency", "rank"
    )
    assert ranked_rows == list(enumerate([2, *[1] * 3_500, 3], start=1))


def test_count_duplicates_normalizes_nan_and_signed_zero_but_distinguishes_columns(
    spark,
):
    duplicates = [
        {"supply": 0.0},
        {"supply": -0.0},
        {"supply": 0.0, "price_usd": float("nan")},
    ]
    distinct = [
        {"max_supply": 0.0},
        {"symbol": "ab", "name": ""},
        {"symbol": "a", "name": "b"},
    ]
    df = history(
        spark, [make_snapshot("a", None, **fields) for fields in duplicates + distinct]
    )
    assert values(count_duplicates(df, ["id"]), "copies") == [(1,), (1,), (1,), (3,)]


def test_as_of_join_matches_latest_fact_at_or_before_each_probe(spark, small_slices):
    fact_series = generate_skewed_series(1, 120, 300, range(999))
    probe_series = generate_skewed_series(2, 150, 300, [0])
    facts_df, slices = make_points_and_slices(spark, fact_series)
    probes_df, _ = make_points_and_slices(spark, probe_series)
    expected = [
        (
            ts,
            max(
                (fact for fact in fact_series[key] if fact[0] <= ts),
                default=(None, None),
            )[1],
        )
        for key, points in probe_series.items()
        for ts, _ in points
    ]
    matched_df = as_of_join(
        probes_df.drop("value"), facts_df, slices, col("at"), "match"
    )
    assert values(matched_df, "at", "match.value") == sorted(expected)


def test_as_of_join_handles_many_tied_timestamps(spark, small_slices):
    earlier = START_TIME - timedelta(hours=1)
    later = START_TIME + timedelta(hours=1)
    tied_points = [(START_TIME, float(i)) for i in range(200)]
    points_df, slices = make_points_and_slices(
        spark, {"hot": [(earlier, 500.0), *tied_points, (later, 7.0)]}
    )
    assert slices.heavy_ties
    matched_df = as_of_join(
        points_df, points_df.filter("value != 7"), slices, col("at"), "match"
    )
    expected = [(earlier, 500.0), *[(START_TIME, 199.0)] * 200, (later, 199.0)]
    assert values(matched_df, "at", "match.value") == expected


def test_consecutive_runs_span_slice_boundaries(spark, small_slices):
    series = generate_skewed_series(3, 300, 1_000, [1.0] * 12 + [2.0, None])
    expected = []
    for points in series.values():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        for run_num, run in enumerate(runs, start=1):
            next_at = runs[run_num][0][0] if run_num < len(runs) else None
            expected.append(
                (run[0][0], run[-1][0], run_num, len(run), run[0][1], next_at)
            )
    runs_df = find_consecutive_runs(*make_points_and_slices(spark, series), ["value"])
    columns = ("first_at", "last_at", "stretch_no", "points", "value", "next_at")
    assert values(runs_df, *columns) == sorted(expected)


@pytest.mark.parametrize("sliced", [True, False])
def test_ema_matches_recurrence_over_6000_half_lives(spark, small_slices, sliced):
    series = generate_skewed_series(4, 1_500, 6_000, [1e-9, 0.5, 3.0, 1e12])
    half_lives = {"fast": 1, "slow": 700}
    expected = {}
    for points in series.values():
        prev_ts, averages = points[0][0], [points[0][1]] * 2
        for ts, value in points:
            hours = (ts - prev_ts) / timedelta(hours=1)
            weights = [0.5 ** (hours / half_life) for half_life in half_lives.values()]
            averages = [
                w * avg + (1 - w) * value
                for w, avg in zip(weights, averages, strict=True)
            ]
            prev_ts, expected[ts] = ts, averages
    df, slices = make_points_and_slices(spark, series)
    unsliced = Slices(slices.keys, slices.order)
    ema_df = exponential_moving_averages(
        df, slices if sliced else unsliced, "value", half_lives
    )
    actual = values(ema_df, "at", *half_lives)
    assert len(actual) == len(expected)
    for ts, *averages in actual:
        assert averages == pytest.approx(expected[ts], rel=1e-9, abs=0)


def test_exact_medians(spark, small_slices):
    rng = random.Random(5)
    group_sizes = {"even": 200, "odd": 101, "two": 2, "one": 1}
    rows = [
        {"key": key, "spread": rng.random(), "tied": float(rng.randrange(3))}
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    expected = [
        (
            key,
            *(
                median(r[c] for r in rows if r["key"] == key)
                for c in ("spread", "tied")
            ),
        )
        for key in group_sizes
    ]
    df = make_df(spark, rows, "key string, spread double, tied double")
    assert values(compute_exact_medians(df, ["key"], ["spread", "tied"])) == sorted(
        expected
    )


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    nodes = [f"n{i:03}" for i in range(200)]
    random.Random(6).shuffle(nodes)
    chain = nodes[:100]
    star = nodes[100:190]
    cycle = nodes[190:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), spoke) for spoke in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
    ]
    expected = [
        (n, min(group))
        for group in (chain, star, cycle)
        for n in group
        if n != min(group)
    ]
    assert values(
        find_component_roots(spark.createDataFrame(edges, ["a", "b"]))
    ) == sorted(expected)


def test_group_aggregate_treats_null_as_a_key(spark):
    rows = [{"key": SKEWED_KEYS[i % 6], "number": i} for i in range(60)]
    group_sizes = Counter(row["key"] for row in rows)
    df = make_df(spark, rows, "key string, number int")
    result_df = with_group_aggregate(
        df, ["key"], "size", F.sum, lit(1), spread_by="number"
    )
    assert values(result_df, "number", "size") == [
        (row["number"], group_sizes[row["key"]]) for row in rows
    ]


def test_not_yet_stored_is_null_safe(spark):
    batch_df = make_df(
        spark, [{"key": key} for key in ("new", "old", None)], "key string"
    )
    stored_df = make_df(
        spark, [{"key": key} for key in ("old", "old", None)], "key string"
    )
    assert values(not_yet_stored(batch_df, stored_df, ["key"])) == [("new",)]


def test_nested_fields_are_extracted_despite_duplicate_json_keys(spark):
    document = '{"data": [{"id": "a", "list": [{"k": 1, "k": 2}], "tokens": {"1": ["x", 1.5]}}]}'
    documents_df = make_df(spark, [{"document": document}], "document string")
    assert values(extract_nested_fields(documents_df)) == [
        (0, "a", "tokens.1", '["x",1.5]')
    ]


def test_nested_fields_are_extracted_at_any_depth(spark):
    document = '{"data": [' + '{"k": ' * 150 + "true" + "}" * 150 + "]}"
    documents_df = make_df(spark, [{"document": document}], "document string")
    assert values(extract_nested_fields(documents_df)) == [
        (0, None, ".".join("k" * 150), "true")
    ]


def test_profiling_uses_last_value_of_duplicate_json_key(spark):
    text = r'{"data": [{"a": "\\\\", "b\":": "\": 1", "a": 2}, {}]}'
    files_df = make_df(
        spark, [{"file_text": text, "modified_at": START_TIME}], FILES_SCHEMA
    )
    profile = values(
        profile_record_keys(files_df), "field_name", "present", "absent", "json_types"
    )
    assert profile == [("a", 1, 1, "number"), ('b":', 1, 1, "string")]
