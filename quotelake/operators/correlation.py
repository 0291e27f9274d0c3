"""Find highly correlated daily series using locality-sensitive hashing (LSH) to avoid a cross join.

Pearson correlation is the cosine similarity of centred vectors, so random hyperplanes (Charikar,
2002) tend to hash correlated series to the same bucket. Two series are compared only on their
overlapping days, and an outlier on any other day would distort a hash of the whole series. Hashing
is therefore done on sliding two-week windows, and a pair needs to collide in only one of them.

Candidates in each bucket are screened using float16 approximations. A pair that passes is emitted
only by its first shared bucket, and its correlation is then computed exactly. There are no false
positives, but a pair that shares no bucket is missed. The number of hash tables is chosen for the
shortest qualifying overlap, so the false negative rate does not grow with the number of series.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from quotelake.operators import correlation_kernels as kernels
from quotelake.session import materialize

SERIES_PER_BUCKET = 128
SERIES_PER_BLOCK = 1_000

_MIN_BITS = 3
_MISS_PROBABILITY = 0.01
_SCREEN_MARGIN = 0.02


def find_correlated_series(
    points_df: DataFrame,
    min_correlation: float,
    min_days: int,
    series_per_bucket: float = SERIES_PER_BUCKET,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Return correlated pairs (`id_a < id_b`) with their Pearson `correlation` and `paired_days`.

    `points_df` must have one finite `value` per `id` and `day_no`, and `min_correlation` must be
    well above zero.
    """
    sorted_points = sort_array(collect_list(struct("day_no", "value")))
    series_df = materialize(
        points_df.groupBy("id")
        .agg(
            sorted_points["day_no"].alias("days"),
            sorted_points["value"].alias("values"),
        )
        .filter(
            (size("days") >= min_days) & (array_min("values") < array_max("values"))
        )
    )
    num_bits, num_tables = _choose_lsh_parameters(
        series_df.count(), min_correlation, min_days, series_per_bucket
    )
    hashed_df = series_df.mapInArrow(
        lambda batches: kernels.hash_series(batches, num_bits, num_tables),
        kernels.HASHED_SCHEMA,
    )
    screen_threshold = min_correlation - _SCREEN_MARGIN
    screened_df = (
        _assign_tiles(hashed_df, series_per_block)
        .groupBy("bucket", "low_block", "high_block")
        .applyInArrow(
            lambda tile: kernels.screen_tile(
                tile, screen_threshold, min_days, num_bits, num_tables
            ),
            kernels.PAIR_SCHEMA,
        )
    )
    candidates_df = screened_df.select(
        least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias("id_b")
    )
    return _compute_exact_correlations(candidates_df, series_df).filter(
        col("correlation") >= min_correlation
    )


def _choose_lsh_parameters(
    num_series: int, min_correlation: float, min_days: int, series_per_bucket: float
) -> tuple[int, int]:
    """Return the number of hash bits and the number of hash tables per window.

    The bits keep buckets small, and the tables are sized to find the worst-case pair: one that
    barely qualifies and whose `min_days` have the least favourable alignment with the windows. In
    a partly covered window, its similarity scales with the square root of the fraction covered.
    """
    num_bits = max(
        _MIN_BITS, math.ceil(math.log2(max(num_series, 1) / series_per_bucket))
    )
    width = kernels.WINDOW_DAYS
    stride = kernels.WINDOW_STRIDE

    def expected_collisions_per_table(first_day: int) -> float:
        end = first_day + min_days
        overlaps = (
            min(end, start + width) - max(first_day, start)
            for start in range(-stride, end, stride)
        )
        angles = (
            math.acos(min_correlation * math.sqrt((days - 1) / (width - 1)))
            for days in overlaps
        )
        return sum((1 - angle / math.pi) ** num_bits for angle in angles)

    min_collisions = min(map(expected_collisions_per_table, range(stride)))
    return num_bits, math.ceil(-math.log(_MISS_PROBABILITY) / min_collisions)


def _assign_tiles(hashed_df: DataFrame, series_per_block: int) -> DataFrame:
    """Explode each series into its buckets, splitting oversized buckets to bound task size.

    An oversized bucket is hash-partitioned into blocks, and each pair of blocks forms a tile.
    """
    members_df = hashed_df.withColumn("bucket", explode("buckets")).drop("buckets")
    block_counts_df = members_df.groupBy("bucket").agg(
        ceil(count("*") / series_per_block).alias("blocks")
    )
    return (
        members_df.join(
            materialize(block_counts_df.filter("blocks > 1")), "bucket", "left"
        )
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("id"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("blocks", "partner")
    )


def _compute_exact_correlations(
    candidates_df: DataFrame, series_df: DataFrame
) -> DataFrame:
    values_by_day_df = series_df.select("id", map_from_arrays("days", "values"))
    paired_values = map_zip_with(
        "a", "b", lambda _, x, y: struct(x.alias("x"), y.alias("y"))
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    return (
        candidates_df.join(values_by_day_df.toDF("id_a", "a"), "id_a")
        .join(values_by_day_df.toDF("id_b", "b"), "id_b")
        .select("id_a", "id_b", inline(map_values(paired_values)))
        .dropna()
        .groupBy("id_a", "id_b")
        .agg(
            count("*").alias("paired_days"),
            when(both_vary, correlation).alias("correlation"),
        )
    )
