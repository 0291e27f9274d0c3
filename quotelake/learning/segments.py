"""Behavioural segmentation of assets with k-means, as an alternative to fixed market cap bands."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, ln, log1p
from pyspark.util import inheritable_thread_target

from quotelake.functions.numbers import is_finite, is_finite_positive
from quotelake.operators.medians import compute_exact_medians
from quotelake.session import cached, materialize

FEATURES = ["movement", "turnover", "log_cap"]
NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 5


def build_asset_features(history: DataFrame) -> DataFrame:
    """Compute log-scaled exact medians of absolute change, turnover and market cap per asset."""
    measures_df = history.filter(
        isnotnull("id")
        & is_finite("change_percent24_hr")
        & is_finite_positive("volume_usd24_hr")
        & is_finite_positive("market_cap_usd")
    ).select(
        "id",
        F.abs("change_percent24_hr").alias("change"),
        (col("volume_usd24_hr") / col("market_cap_usd")).alias("traded"),
        col("market_cap_usd").alias("cap"),
    )
    return compute_exact_medians(
        measures_df, ["id"], ["change", "traded", "cap"]
    ).select(
        "id",
        log1p("change").alias("movement"),
        ln("traded").alias("turnover"),
        ln("cap").alias("log_cap"),
    )


def fit_segments(
    history: DataFrame, model_path: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster the assets and return their features and segment assignments.

    The fitted scaler and k-means model are saved to `model_path`, which must not exist.
    """
    features_df = materialize(build_asset_features(history))
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    scaling_model = Pipeline(stages=[assembler, scaler]).fit(features_df)
    with cached(scaling_model.transform(features_df).select("features")) as scaled_df:
        kmeans_model = _fit_best_kmeans(scaled_df, num_segments)

    model = PipelineModel([*scaling_model.stages, kmeans_model])
    model.save(model_path)
    return model.transform(features_df).select("id", *FEATURES, "segment")


def _fit_best_kmeans(scaled_df: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> tuple[float, KMeansModel]:
        # One initialisation step per segment finds every cluster even if most assets are identical.
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=100, tol=1e-3
        )
        model = kmeans.setPredictionCol("segment").fit(scaled_df)
        return model.summary.trainingCost, model

    with ThreadPoolExecutor(_NUM_INITIALISATIONS) as pool:
        results = pool.map(
            inheritable_thread_target(scaled_df.sparkSession)(fit),
            range(_NUM_INITIALISATIONS),
        )
        return min(results, key=lambda cost_and_model: cost_and_model[0])[1]
