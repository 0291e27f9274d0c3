"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, sort_array, when

from quotelake.functions.common import evaluate_once
from quotelake.operators.slices import Slices, running_sum, total_sum


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the median of each of `columns`, which must be non-null.

    Spark's `median` collects all of a group's values in one buffer. This instead computes a
    running count across slices and keeps only the one or two middle values.
    """
    group_cols = [*keys, "_column"]
    values_df = df.unpivot(list(keys), list(columns), "_column", "_value")
    slices = Slices.plan(values_df, group_cols, ["_value"])
    if slices.heavy_ties:
        values_df = values_df.groupBy(*group_cols, "_value").count()
    else:
        values_df = values_df.withColumn("count", lit(1))
    ranked_df = slices.scan(
        values_df, _up_to_here=running_sum("count"), _all=total_sum("count")
    )
    middle_df = ranked_df.filter(
        "2 * _up_to_here >= _all AND 2 * (_up_to_here - count) <= _all"
    )
    return middle_df.groupBy(*keys).agg(
        *(
            avg(when(col("_column") == name, col("_value"))).alias(name)
            for name in columns
        )
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array of non-null values, or null if it is empty."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower = get(sorted_values, ((size - 1) / 2).cast("int"))
        upper = get(sorted_values, (size / 2).cast("int"))
        return (lower + upper) / 2

    return evaluate_once(sort_array(values), compute_median)
