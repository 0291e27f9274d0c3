"""Tests that models are accurate on holdout data, have no look-ahead bias and can be reloaded."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from quotelake.learning import anomalies, forecasts, segments
from quotelake.queries import models
from quotelake.queries import sql_parts as sql
from quotelake.sources.datasets import read_dataset
from tests.support import assert_same_table, at, history, run_sql, make_snapshot, values

FEATURES_SQL = f"""
    SELECT id, ln(1 + median(abs(change_percent24_hr))) AS movement,
           ln(median(volume_usd24_hr / market_cap_usd)) AS turnover,
           ln(median(market_cap_usd)) AS log_cap
    FROM asset_history WHERE id IS NOT NULL AND isfinite(change_percent24_hr)
     AND {sql.all_finite_positive("volume_usd24_hr", "market_cap_usd")} GROUP BY id"""


def held_out_sql(measure, columns):
    return f"""
        WITH days AS MATERIALIZED (SELECT *, {measure} AS value FROM {sql.daily_measures(measure)})
        SELECT today.id, today.reference_date, {columns}
        FROM days today JOIN days before
          ON today.id = before.id AND today.reference_date = before.reference_date + 1
        WHERE today.reference_date > (SELECT max(reference_date) - 14 FROM days)"""


DIRECTIONS_SQL = held_out_sql("price_usd", "today.value > before.value AS went_up")
VOLUMES_SQL = held_out_sql(
    "volume_usd24_hr", "today.value AS actual_usd, before.value AS previous_usd"
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    result = models.asset_segments(spark, sample_dir).toArrow()
    assert_same_table(result.drop("segment"), run_sql(FEATURES_SQL, sample_dir))

    pdf = result.to_pandas()
    features = pdf[segments.FEATURES].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == pdf.segment).mean() >= 0.98
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_four_distinct_feature_vectors_yield_four_segments_and_reloadable_model(
    spark, lake
):
    market_caps = [1e9] * 50 + [1e3, 2e9, 3e9]
    rows = [
        make_snapshot(
            f"a{i}",
            None,
            change_percent24_hr=0.1,
            market_cap_usd=cap,
            volume_usd24_hr=5,
        )
        for i, cap in enumerate(market_caps)
    ]
    assets_df = history(spark, rows)
    assignments = values(
        segments.fit_segments(assets_df, lake.path("model")), "id", "segment"
    )
    rescored_df = PipelineModel.load(lake.path("model")).transform(
        segments.build_asset_features(assets_df)
    )
    assert {segment for _, segment in assignments} == {0, 1, 2, 3}
    assert values(rescored_df, "id", "segment") == assignments


def test_direction_model_beats_random_baseline_on_holdout(spark, sample_dir):
    result = models.next_day_direction(spark, sample_dir).toArrow()
    assert_same_table(
        result.drop("up_probability"), run_sql(DIRECTIONS_SQL, sample_dir)
    )
    pdf = result.to_pandas()
    pos_scores, neg_scores = (
        pdf.up_probability[pdf.went_up == label].to_numpy() for label in (True, False)
    )
    area_under_roc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert area_under_roc >= 0.55


def test_volume_forecast_beats_naive_baseline(spark, sample_dir):
    result = models.volume_forecast(spark, sample_dir).toArrow()
    assert_same_table(result.drop("forecast_usd"), run_sql(VOLUMES_SQL, sample_dir))
    pdf = result.to_pandas()

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / pdf.actual_usd)).mean()

    assert mean_abs_log_error(pdf.forecast_usd) <= 0.95 * mean_abs_log_error(
        pdf.previous_usd
    )


@pytest.mark.parametrize(
    ("predict", "measure", "output"),
    [
        (forecasts.predict_direction, "price_usd", "up_probability"),
        (forecasts.forecast_volume, "volume_usd24_hr", "forecast_usd"),
    ],
)
def test_predictions_have_no_look_ahead_bias(
    spark, lake, sample_dir, predict, measure, output
):
    original_df = read_dataset(spark, sample_dir, "asset_history")
    in_test_period = col("ingestion_timestamp") >= lit(at("2026-03-18"))
    altered_df = original_df.withColumn(
        measure, when(in_test_period, 3).otherwise(1) * col(measure)
    )

    def get_predictions(df, model_name):
        first_test_day_df = predict(df, lake.path(model_name)).where(
            "reference_date = DATE'2026-03-18'"
        )
        return dict(values(first_test_day_df, "id", output))

    expected = get_predictions(original_df, "actual")
    assert expected and get_predictions(altered_df, "altered") == pytest.approx(
        expected
    )


def test_anomalies_are_scored_against_per_asset_profiles(spark, lake):
    rng = np.random.default_rng(1)
    timestamps = [at("2026-01-01") + timedelta(hours=8 * step) for step in range(180)]
    prices = {
        "wild": np.exp(np.cumsum(rng.normal(0.01, 0.04, 180))),
        "pegged": np.ones(180),
    }
    rows = {
        (asset_id, step): make_snapshot(
            asset_id,
            ts,
            price_usd=series[step],
            volume_usd24_hr=rng.lognormal(9, 0.2),
            supply=1e6,
        )
        for asset_id, series in prices.items()
        for step, ts in enumerate(timestamps)
    }
    injected_anomalies = {
        ("wild", 50): ("price_usd", 10),
        ("wild", 90): ("volume_usd24_hr", 50),
        ("pegged", 20): ("price_usd", 1.08),
        ("pegged", 70): ("supply", 2),
    }
    for key, (measure, factor) in {
        **injected_anomalies,
        ("wild", 120): ("price_usd", 1.08),
    }.items():
        rows[key][measure] *= factor

    train_df = history(spark, rows.values())
    profiles_df = anomalies.fit_anomaly_profiles(train_df, lake).read()
    flagged_df = anomalies.score_snapshots(train_df, profiles_df).where("is_anomaly")
    expected = sorted(
        (asset_id, timestamps[step]) for asset_id, step in injected_anomalies
    )
    assert values(flagged_df, "id", "ingestion_timestamp") == expected

    batch = [
        make_snapshot(asset_id, "2026-03-05", price_usd=2.0)
        for asset_id in ("pegged", "unknown")
    ]
    scored_df = anomalies.score_snapshots(history(spark, batch), profiles_df)
    assert values(scored_df, "id", "is_anomaly") == [
        ("pegged", True),
        ("unknown", False),
    ]


def test_predict_direction_works_after_table_write_in_same_session(spark, lake):
    rows = [
        make_snapshot("a", f"2026-04-{day:02}", price_usd=1.0 + day % 3)
        for day in range(1, 29)
    ]
    lake.history.append(history(spark, rows))
    scored_df = forecasts.predict_direction(lake.history.read(), lake.path("model"))
    probabilities = [p for (p,) in values(scored_df, "up_probability")]
    assert len(probabilities) == forecasts.TEST_DAYS and all(
        0 <= p <= 1 for p in probabilities
    )
