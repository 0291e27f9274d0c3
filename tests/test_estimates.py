"""Test that approximate queries stay within their error bounds of the exact result."""

from bisect import bisect_right

import numpy as np
import pandas as pd
import pytest
from quotelake.operators.correlation import find_correlated_series
from quotelake.queries import sql_parts as sql
from tests.support import values


def assert_pair_precision_and_recall(pairs_df, returns):
    """Assert 100% precision and at least 95% recall. `returns` has one column per asset."""
    observed_mask = returns.notna().astype(float)
    overlap_days = observed_mask.T @ observed_mask
    correlations = returns.corr(min_periods=14).stack()
    true_pairs = {
        (a, b): value
        for (a, b), value in correlations.items()
        if a < b and value >= 0.9
    }
    rows = values(pairs_df)
    for id_a, id_b, days, correlation in rows:
        assert correlation == pytest.approx(true_pairs[id_a, id_b])
        assert days == overlap_days.at[id_a, id_b]
    assert len(rows) == len({row[:2] for row in rows}) >= 0.95 * len(true_pairs)
    return len(rows)


def test_correlation_search_handles_small_buckets_gaps_outliers_and_skew(spark):
    rng = np.random.default_rng(3)
    base_series = rng.normal(size=(90, 120))
    correlated_series = base_series + 0.4 * rng.normal(size=base_series.shape)
    dense_cluster = base_series[:, :1] + 0.05 * rng.normal(size=(90, 12))
    matrix = np.hstack(
        [base_series, correlated_series, dense_cluster, np.zeros((90, 2))]
    )
    matrix[rng.random(matrix.shape) < 0.08] = np.nan
    # Give some base series an outlier on a day that is missing from their correlated series.
    matrix[40, 1:30], matrix[40, 121:150] = 500.0, np.nan
    returns = pd.DataFrame(matrix).rename(columns="asset{:03}".format)
    rows = [(asset, day, value) for (day, asset), value in returns.stack().items()]

    returns_df = spark.createDataFrame(rows, "id string, day_no int, value double")
    pairs_df = find_correlated_series(
        returns_df, 0.9, 14, series_per_bucket=2, series_per_block=5
    )
    assert assert_pair_precision_and_recall(pairs_df, returns) > 150


def test_finds_pairs_with_short_overlaps_among_ten_thousand_assets(spark):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(10_300, 90))
    expected_pairs = set()
    for base_id, correlated_id in enumerate(range(10_000, 10_300)):
        days = np.arange(14 + base_id % 7) + rng.integers(70)
        noisy_returns = matrix[base_id, days] + 0.4 * rng.normal(size=len(days))
        matrix[correlated_id] = np.nan
        matrix[correlated_id, days] = noisy_returns
        if np.corrcoef(matrix[base_id, days], noisy_returns)[0, 1] >= 0.9:
            expected_pairs.add((base_id, correlated_id))
    asset_idx, day_idx = np.nonzero(np.isfinite(matrix))
    returns_pdf = pd.DataFrame(
        {
            "id": asset_idx,
            "day_no": day_idx.astype("int32"),
            "value": matrix[asset_idx, day_idx],
        }
    )
    returns_df = spark.createDataFrame(returns_pdf).selectExpr(
        "lpad(id, 5, '0') AS id", "day_no", "value"
    )

    actual_pairs = {
        (int(a), int(b))
        for a, b in values(find_correlated_series(returns_df, 0.9, 14), "id_a", "id_b")
    }
    assert len(actual_pairs & expected_pairs) >= 0.95 * len(expected_pairs) > 150
    assert all(
        pd.Series(matrix[a]).corr(pd.Series(matrix[b]), min_periods=14) >= 0.9
        for a, b in actual_pairs
    )
