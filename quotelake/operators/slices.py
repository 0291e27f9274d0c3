"""Skew-safe ordered window functions that split hot keys across tasks.

`Window.partitionBy("id")` sorts all rows of an asset in a single task, and one asset can hold a
third of the history. `Slices` range-partitions such hot keys by sort order into slices of roughly
equal size. A window function then runs on every slice in parallel, and any state a slice needs
from the others (a count, a neighbouring row) comes from a summary with one row per slice.

Results are exact for any slice boundaries; sampling only affects how balanced the slices are. Only
hot keys are split, and if there are none the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    from_json,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from quotelake.functions.common import ColumnOrName, evaluate_once
from quotelake.functions.times import ISO_TIMESTAMP_FORMAT
from quotelake.operators.joins import null_safe_join
from quotelake.session import cached, shuffle_partitions

SLICE_COLUMN = "_slice"

# Keys with fewer rows than this are not worth splitting. The session config overrides the default.
MIN_SLICE_ROWS_SETTING = "spark.quotelake.minSliceRows"
MIN_SLICE_ROWS = 5_000

_SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 50
_BOUNDARY_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": ISO_TIMESTAMP_FORMAT}


@dataclass(frozen=True)
class WindowScan:
    """A window function split into four steps so that its results can be merged across slices.

    `within_slice` computes the local result, as if the slice were the whole key. `summary`
    aggregates a slice, given each row's sort key. `across_slices` derives from the summaries the
    value carried into each slice from the others. `combine` merges the local result with that
    carried value, which is null for keys that are not split.
    """

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> WindowScan:
    """Sum a non-null `value` over the key's rows, up to and including the current row."""
    return WindowScan(
        within_slice=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        across_slices=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> WindowScan:
    """Assign a 1-based bigint row number within each key."""
    return running_sum(lit(1))


def total_sum(value: ColumnOrName) -> WindowScan:
    """Sum `value` over all rows of the key."""
    return WindowScan(
        within_slice=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        across_slices=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        combine=lambda local, total: coalesce(total, local),
    )


def lag_struct(*columns: ColumnOrName) -> WindowScan:
    """Get a struct of `columns` from the key's previous row, or null for its first row."""
    row = struct(*columns)
    return WindowScan(
        within_slice=lambda window: lag(row).over(window),
        summary=lambda sort_key: max_by(row, sort_key),
        across_slices=lambda last_rows, window: lag(last_rows).over(window),
        combine=coalesce,
    )


def lead_struct(*columns: ColumnOrName) -> WindowScan:
    """Get a struct of `columns` from the key's next row, or null for its last row."""
    row = struct(*columns)
    return WindowScan(
        within_slice=lambda window: lead(row).over(window),
        summary=lambda sort_key: min_by(row, sort_key),
        across_slices=lambda first_rows, window: lead(first_rows).over(window),
        combine=coalesce,
    )


def last_non_null(column: str) -> WindowScan:
    """Forward-fill `column` with the key's latest non-null value at or before the current row."""
    return WindowScan(
        within_slice=lambda window: last(column, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(column, when(isnotnull(column), sort_key)),
        across_slices=lambda last_values, window: last(
            last_values, ignorenulls=True
        ).over(_preceding_frame(window)),
        combine=coalesce,
    )


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split a DataFrame's hot keys into slices. Build with `Slices.plan`.

    `heavy_ties` means that at least a slice's worth of rows share a single sort key, so no boundary
    can separate them. Returned DataFrames keep their `SLICE_COLUMN` and their partitioning, so
    chained calls shuffle the rows only once.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    heavy_keys: tuple[int, ...] = ()
    heavy_ties: bool = False
    cuts: Column | None = None
    cut_count: int = 0

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Slices":
        """Choose slice boundaries by sampling the `keys` and `order_cols` of `df` in one pass.

        The boundaries are also valid for any subset of `df`, so plan on a cheap table scan and
        apply the result after aggregating. There are at most about four boundaries per shuffle
        partition, regardless of data size. This bounds both the data sorted and collected here and
        the size of every later summary.
        """
        spark = df.sparkSession
        unsliced = cls(tuple(keys), tuple(order_cols))
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
        step = min(_SAMPLED_ROWS_PER_SLICE, min_rows)
        target_size = step * _SLICES_PER_PARTITION * shuffle_partitions(spark)
        sample_df = df.sample(step / min_rows, seed=0).select(
            unsliced._position().alias("cut")
        )
        with cached(sample_df) as cached_df:
            sample_size = cached_df.count()
            if sample_size <= step:
                return unsliced
            return unsliced._cut_every(
                step,
                cached_df.sample(min(1.0, target_size / sample_size), seed=1_000_003),
            )

    def _cut_every(self, step: int, sample_df: DataFrame) -> "Slices":
        """Place a slice boundary at every `step`-th sampled row of each key, in sort order."""
        row_num = F.row_number().over(Window.partitionBy("cut._key").orderBy("cut"))
        boundaries = sort_array(collect_list("cut"))
        stats = (
            sample_df.withColumn("place", row_num)
            .filter(col("place") % step == 0)
            .agg(
                array_distinct(boundaries["_key"]).alias("heavy_keys"),
                size(collect_set("cut")).alias("distinct_cuts"),
                to_json(boundaries, _BOUNDARY_JSON_OPTIONS).alias("cuts"),
                count("*").alias("cut_count"),
            )
            .first()
        )
        boundaries_schema = ArrayType(sample_df.schema["cut"].dataType)
        return replace(
            self,
            heavy_keys=tuple(stats.heavy_keys),
            heavy_ties=stats.distinct_cuts < stats.cut_count,
            cuts=from_json(lit(stats.cuts), boundaries_schema, _BOUNDARY_JSON_OPTIONS),
            cut_count=stats.cut_count,
        )

    @property
    def unit(self) -> tuple[str, ...]:
        """The columns that identify a slice, which are safe to partition a window by."""
        return (*self.keys, SLICE_COLUMN) if self.heavy_keys else self.keys

    def assign(self, df: DataFrame) -> DataFrame:
        """If there are hot keys, add `SLICE_COLUMN`, non-decreasing in each key's sort order."""
        if not self.heavy_keys or SLICE_COLUMN in df.columns:
            return df
        slice_id = evaluate_once(self._position(), self._count_cuts_up_to)
        return df.withColumn(
            SLICE_COLUMN, when(self._is_heavy(), slice_id).otherwise(0)
        )

    def greatest_of_ties(self, df: DataFrame, value_col: str) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the maximum `value_col`.

        This reuses the shuffle and sort that `scan` already needs. Only `heavy_ties` triggers a
        separate shuffle, so that the duplicates are combined map-side.
        """
        if self.heavy_ties:
            return df.groupBy(*self.keys, *self.order).agg(
                F.max(value_col).alias(value_col)
            )
        sort_key = struct(*self.order)
        next_sort_key = lead(sort_key).over(
            Window.partitionBy(*self.unit).orderBy(*self.order, value_col)
        )
        return (
            self.assign(df)
            .withColumn("_tied", sort_key.eqNullSafe(next_sort_key))
            .filter("NOT _tied")
            .select(*self.unit, *self.order, value_col)
        )

    def scan(
        self, df: DataFrame, then_by: Sequence[str] = (), **scans: WindowScan
    ) -> DataFrame:
        """Add one column per scan. Rows still tied after `then_by` must be interchangeable."""
        order_cols = (*self.order, *then_by)
        sliced_df = self.assign(df)
        slice_window = Window.partitionBy(*self.unit).orderBy(*order_cols)
        local_df = sliced_df.withColumns(
            {name: scan.within_slice(slice_window) for name, scan in scans.items()}
        )
        if not self.heavy_keys:
            return local_df

        carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        summaries_df = (
            sliced_df.filter(self._is_heavy())
            .groupBy(*self.unit)
            .agg(
                *(
                    scan.summary(struct(*order_cols)).alias(name)
                    for name, scan in carry_scans.items()
                )
            )
            .withColumns(
                {
                    name: scan.across_slices(col(name), summary_window)
                    for name, scan in carry_scans.items()
                }
            )
        )
        combined_cols = {
            name: scan.combine(col(name), col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        # Safe to broadcast: a key with n boundaries has at most n + 1 slices, so there are at most
        # 2 * cut_count summary rows.
        joined_df = null_safe_join(local_df, broadcast(summaries_df), self.unit, "left")
        return joined_df.withColumns(combined_cols).drop(*carry_scans)

    def _key_hash_sql(self) -> str:
        return f"xxhash64({', '.join(self.keys) or 0})"

    def _position(self) -> Column:
        return struct(expr(self._key_hash_sql()).alias("_key"), *self.order)

    def _is_heavy(self) -> Column:
        return expr(
            f"{self._key_hash_sql()} IN ({', '.join(map(str, self.heavy_keys))})"
        )

    def _count_cuts_up_to(self, sort_key: Column) -> Column:
        """Count boundaries at or before `sort_key` by binary search with power-of-two strides."""
        strides = [2**power for power in reversed(range(self.cut_count.bit_length()))]
        return aggregate(
            lit(strides),
            lit(0),
            lambda acc, stride: when(
                try_element_at(self.cuts, acc + stride) <= sort_key, acc + stride
            ).otherwise(acc),
        )
