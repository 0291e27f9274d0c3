"""The gold layer: persistent views that expose the history with business column names.

Views are stored as SQL, so they persist after the job ends and include rows appended later.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.labels import market_cap_band_sql, price_status_sql
from quotelake.functions.numbers import nan_to_null_sql
from quotelake.functions.times import utc_date_sql
from quotelake.operators.snapshots import RECENCY_ORDER
from quotelake.schemas import (
    BULK_TO_HISTORY,
    BUSINESS_NAMES,
    MEASURES,
    PROCESSED_COLUMNS,
    UTC_DAY,
)

# Map each history column exposed by a view to its source table column. The bulk path has no
# requested id, and records a source where the per-asset path records a file name.
HISTORY_COLUMN_MAPPING = {column: column for column in PROCESSED_COLUMNS}
BULK_COLUMN_MAPPING = {
    **{column: source_col for source_col, column in BULK_TO_HISTORY.items()},
    "source_file": "source",
    "ingestion_timestamp": "ingestion_timestamp",
}

logger = logging.getLogger(__name__)


def publish_history_view(
    spark: SparkSession,
    table: str,
    view: str,
    column_mapping: Mapping[str, str] = HISTORY_COLUMN_MAPPING,
) -> DataFrame:
    """Create or replace `view` with every snapshot in `table`."""
    return _publish_view(
        spark,
        view,
        f"SELECT {_select_list(spark.table(table), column_mapping)} FROM {table}",
    )


def publish_latest_view(
    spark: SparkSession,
    table: str,
    view: str,
    column_mapping: Mapping[str, str] = HISTORY_COLUMN_MAPPING,
) -> DataFrame:
    """Create or replace `view` with the latest snapshot row for each asset in `table`."""
    exprs = _column_expressions(column_mapping)
    order_by = ", ".join(
        f"{exprs[name]} DESC" for name in RECENCY_ORDER if name in exprs
    )
    row_number_expr = f"row_number() OVER (PARTITION BY id ORDER BY {order_by})"
    ranked_subquery = f"(SELECT *, {row_number_expr} AS _recency FROM {table})"
    select_list = _select_list(spark.table(table), column_mapping)
    return _publish_view(
        spark, view, f"SELECT {select_list} FROM {ranked_subquery} WHERE _recency = 1"
    )


def with_history_column_names(view_df: DataFrame) -> DataFrame:
    """Rename a view's business columns back to the history table's column names."""
    return view_df.withColumnsRenamed(
        {alias: column for column, alias in BUSINESS_NAMES.items()}
    )


def _column_expressions(column_mapping: Mapping[str, str]) -> dict[str, str]:
    return {
        column: nan_to_null_sql(source_col) if column in MEASURES else source_col
        for column, source_col in column_mapping.items()
    }


def _select_list(table_df: DataFrame, column_mapping: Mapping[str, str]) -> str:
    """Build the view's SELECT list, using UTC_DAY if present so date filters prune partitions."""
    exprs = _column_expressions(column_mapping)
    computed_day = utc_date_sql(exprs["ingestion_timestamp"])
    exprs["reference_date"] = UTC_DAY if UTC_DAY in table_df.columns else computed_day
    exprs["price_status"] = price_status_sql(exprs["change_percent24_hr"])
    exprs["market_cap_band"] = market_cap_band_sql(exprs["market_cap_usd"])
    return ", ".join(
        f"{expr} AS {BUSINESS_NAMES[column]}" for column, expr in exprs.items()
    )


def _publish_view(spark: SparkSession, view: str, query: str) -> DataFrame:
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    logger.info("published %s", view)
    return spark.table(view)
