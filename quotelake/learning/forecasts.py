"""One-day-ahead forecasting models, with the last days of the history held out as a test set.

Features are computed from earlier days only, to avoid data leakage.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    exp,
    isnotnull,
    lit,
    ln,
    signum,
    tanh,
    try_divide,
    when,
)

from quotelake.analytics.performance import (
    asset_day_window,
    compute_daily_returns,
    get_daily_values,
)
from quotelake.operators.medians import array_median
from quotelake.session import materialize

TEST_DAYS = 14

# Bad quotes are off by large factors. Clipping log values limits their influence on the model.
_MAX_ABS_RETURN = 0.25
_MAX_ABS_VOLUME_CHANGE = 1.5


def _lookback_window(days: int) -> WindowSpec:
    return asset_day_window().rangeBetween(-days, -1)


def _clip(value: Column, bound: float) -> Column:
    return when(F.abs(value) > bound, signum(value) * bound).otherwise(value)


def predict_direction(
    history: DataFrame, model_path: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict each asset's probability of closing above the prior day, for the last `test_days`.

    Fits a logistic regression on recent momentum normalised by the asset's volatility and saves it
    to `model_path`, which must not exist.
    """
    clipped_return = _clip(col("log_return"), _MAX_ABS_RETURN)
    volatility = avg(F.abs(clipped_return)).over(_lookback_window(28))
    went_up = col("close_usd") > col("previous_usd")
    features = {
        **{
            f"momentum_{days}d": tanh(
                try_divide(
                    avg(clipped_return).over(_lookback_window(days)), 2 * volatility
                )
            )
            for days in (1, 3, 7)
        },
        "rising_bias": avg(went_up.cast("int")).over(_lookback_window(28)) - 0.5,
        "stood_still": avg((clipped_return == 0).cast("int")).over(_lookback_window(1)),
    }
    examples_df = compute_daily_returns(history).withColumns(
        {**features, "went_up": went_up, "label": went_up.cast("double")}
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
    predictions_df = _train_and_score(
        examples_df, list(features), estimator, model_path, test_days
    )
    up_probability = vector_to_array(col("probability"))[1].alias("up_probability")
    return predictions_df.select("id", "reference_date", "went_up", up_probability)


def forecast_volume(
    history: DataFrame, model_path: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return each asset's forecast and actual daily volume for the last `test_days`.

    Volume is mean-reverting, so a linear regression in log space predicts its deviation from the
    asset's baseline using the previous day's and week's deviations. The model is saved to
    `model_path`, which must not exist.
    """
    volume = col("volume_usd24_hr")
    baseline = col("usual")

    def median_log_volume(days: int) -> Column:
        return array_median(collect_list(ln(volume)).over(_lookback_window(days)))

    previous_deviation = ln("previous_usd") - baseline
    features = {
        "yesterday": _clip(previous_deviation, _MAX_ABS_VOLUME_CHANGE),
        "yesterday_near": _clip(previous_deviation, _MAX_ABS_VOLUME_CHANGE / 3),
        "last_week": _clip(col("recent") - baseline, _MAX_ABS_VOLUME_CHANGE),
    }
    examples_df = (
        get_daily_values(history, "volume_usd24_hr")
        .withColumns(
            {
                "previous_usd": F.max(volume).over(_lookback_window(1)),
                "recent": median_log_volume(7),
                "usual": median_log_volume(28),
            }
        )
        .withColumns(
            {**features, "label": _clip(ln(volume) - baseline, _MAX_ABS_VOLUME_CHANGE)}
        )
    )
    estimator = LinearRegression(regParam=1e-4, solver="normal")
    return _train_and_score(
        examples_df, list(features), estimator, model_path, test_days
    ).select(
        "id",
        "reference_date",
        volume.alias("actual_usd"),
        "previous_usd",
        exp(baseline + col("prediction")).alias("forecast_usd"),
    )


def _train_and_score(
    df: DataFrame,
    feature_cols: list[str],
    estimator: Estimator,
    model_path: str,
    test_days: int,
) -> DataFrame:
    """Fit `estimator` on all but the last `test_days`, save the model and score the test set."""
    df = materialize(df.fillna(0.0, feature_cols))
    last_day = df.agg(F.max("day_no")).first()[0] or 0
    labelled_df = df.filter(isnotnull("previous_usd"))
    is_test = col("day_no") > last_day - test_days

    # Two all-zero examples, labelled 0 and 1, act as a prior so training succeeds on any history.
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        *(lit(0.0).alias(name) for name in feature_cols),
    )
    train_df = (
        labelled_df.filter(~is_test)
        .select("label", *feature_cols)
        .unionByName(prior_df)
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(train_df).save(model_path)
    # Reload the model to drop its training summary. The summary references the session, which is
    # not serialisable once it has observed a write.
    return PipelineModel.load(model_path).transform(labelled_df.filter(is_test))
