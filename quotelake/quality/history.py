"""Data quality checks for the history table and its published views."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from quotelake.functions.labels import is_suspicious, suspicious_value_rules
from quotelake.operators.joins import null_safe_join
from quotelake.operators.snapshots import count_duplicates, replace_nan_with_null
from quotelake.sinks.views import with_history_column_names

CRITICAL_COLUMNS = ("id", "symbol", "price_usd", "ingestion_timestamp")


def quality_count_exprs(*critical_columns: str) -> dict[str, Column]:
    """Return additive counts of all rows, nulls per column and suspicious rows. Assumes no NaN."""
    return {
        "total_rows": count("*"),
        **{f"null_{name}": count_if(isnull(name)) for name in critical_columns},
        "suspicious_rows": count_if(is_suspicious()),
    }


def run_all_checks(
    history: DataFrame, latest_view: DataFrame, history_view: DataFrame
) -> DataFrame:
    """Return one `result` per `check_name`. All checks on the table share a single scan."""
    count_exprs = quality_count_exprs(*CRITICAL_COLUMNS)
    per_snapshot = (
        replace_nan_with_null(history)
        .groupBy("id", "ingestion_timestamp")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    table_metrics = per_snapshot.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs),
        count_distinct("id").alias("distinct_assets"),
        count_if(col("total_rows") > 1).alias("duplicate_snapshots"),
    )
    results = [
        table_metrics,
        latest_view.agg(count("*").alias("latest_view_rows")),
        history_view.agg(count("*").alias("history_view_rows")),
    ]
    unpivoted = (result.unpivot([], None, "check_name", "result") for result in results)
    return reduce(DataFrame.union, unpivoted)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the position, data type, non-null count and null count of every column."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            count(name).alias("non_null"),
            (count("*") - count(name)).alias("null_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    return (
        replace_nan_with_null(df)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def latest_view_counts(latest_view: DataFrame) -> DataFrame:
    """Count the latest view's rows, distinct assets, null prices and null symbols in one row."""
    return with_history_column_names(latest_view).agg(
        count("*").alias("total_linhas"),
        count_distinct("id").alias("total_ativos"),
        *(
            count_if(isnull(name)).alias(f"{name}_nulo")
            for name in ("price_usd", "symbol")
        ),
    )


def find_duplicate_ids(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate ids and their row counts (`qtd`) for each named relation (`checked_in`)."""
    ids = (
        df.select(lit(name).alias("checked_in"), "id") for name, df in relations.items()
    )
    counts = (
        reduce(DataFrame.union, ids)
        .groupBy("checked_in", "id")
        .agg(count("*").alias("qtd"))
    )
    return counts.filter("qtd > 1")


def find_duplicate_snapshots(history: DataFrame) -> DataFrame:
    """Return duplicate (id, timestamp) keys with total (`qtd`) and distinct (`versions`) row counts."""
    keys = ["id", "ingestion_timestamp"]
    return (
        count_duplicates(history, keys)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("qtd"), count("*").alias("versions"))
        .filter("qtd > 1")
    )


def find_rule_violations(history: DataFrame) -> DataFrame:
    """Return rows with invalid numeric values, listing the violated rules in `broken_rules`."""
    violated_rules = (
        when(is_violated, name)
        for name, is_violated in suspicious_value_rules().items()
    )
    suspicious = replace_nan_with_null(history).filter(is_suspicious())
    return suspicious.withColumn("broken_rules", concat_ws(",", *violated_rules))


def reconcile_views(
    history: DataFrame, latest_view: DataFrame, history_view: DataFrame
) -> DataFrame:
    """Check per id that the history view's row count matches and the latest view has only the latest row."""
    max_timestamp = F.max("ingestion_timestamp")

    def summarize_by_id(
        df: DataFrame, count_alias: str, *aggregates: Column
    ) -> DataFrame:
        return df.groupBy("id").agg(count("*").alias(count_alias), *aggregates)

    summaries = (
        summarize_by_id(history, "table_rows", max_timestamp.alias("newest_at")),
        summarize_by_id(with_history_column_names(history_view), "history_rows"),
        summarize_by_id(
            with_history_column_names(latest_view),
            "latest_rows",
            max_timestamp.alias("latest_at"),
        ),
    )
    count_columns = ["table_rows", "history_rows", "latest_rows"]
    is_valid = F.expr(
        "history_rows = table_rows AND latest_rows = 1 AND newest_at <=> latest_at"
    )
    return (
        reduce(
            lambda left, right: null_safe_join(left, right, ["id"], "full"), summaries
        )
        .fillna(0, count_columns)
        .select(
            "id", *count_columns, "newest_at", "latest_at", is_valid.alias("is_valid")
        )
    )
