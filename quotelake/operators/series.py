"""Time-series operators that Spark lacks: as-of joins, consecutive runs and exponential averages.

Each takes `Slices` ordered by a single time column, so no key's series has to fit in one task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    expm1,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from quotelake.functions.times import MICROS_PER_HOUR
from quotelake.operators.slices import (
    WindowScan,
    Slices,
    lead_struct,
    last_non_null,
    lag_struct,
    row_number,
    running_sum,
)

# Within a rescaling interval, terms are scaled up or down by at most 2 ** 256, which fits in a
# double. Terms a full interval old have decayed by 2 ** 512, about 138 orders of magnitude below
# double precision.
_HALF_LIVES_PER_RESCALE = 512


def as_of_join(
    probes_df: DataFrame,
    facts_df: DataFrame,
    slices: Slices,
    as_of: Column,
    output_col: str,
) -> DataFrame:
    """Join each probe row to the latest fact with the same key at or before the time `as_of`.

    The fact is added as the struct column `output_col`, or null if there is no match. Timestamp
    ties resolve to the greatest fact struct. Both sides are unioned and the facts are
    forward-filled, so this takes a single sort and never pairs a probe with more than one fact.
    """
    (time_col,) = slices.order
    fact_events_df = facts_df.select(
        *slices.keys,
        time_col,
        struct(*facts_df.drop(*slices.keys).columns).alias("_fact"),
    )
    if slices.heavy_ties:
        fact_events_df = slices.greatest_of_ties(fact_events_df, "_fact")
    probe_events_df = probes_df.select(
        *slices.keys,
        as_of.alias(time_col),
        struct(*probes_df.drop(*slices.keys).columns).alias("_probe"),
    )
    events_df = fact_events_df.unionByName(probe_events_df, allowMissingColumns=True)
    events_df = events_df.withColumn("_is_probe", isnotnull("_probe"))
    if slices.heavy_ties:
        # Many distinct probes may share a timestamp. Order by hash to split them across slices.
        events_df = events_df.withColumn(
            "_spread", when(col("_is_probe"), xxhash64("_probe"))
        )
        slices = Slices.plan(events_df, slices.keys, [time_col, "_spread"])
    matched_df = slices.scan(
        events_df,
        then_by=["_is_probe", "_fact"],
        **{output_col: last_non_null("_fact")},
    )
    return matched_df.filter("_is_probe").select(*slices.keys, "_probe.*", output_col)


def find_consecutive_runs(
    points_df: DataFrame, slices: Slices, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive points with equal `value_cols`.

    `points_df` must have one row per key and timestamp. The result contains the keys, `value_cols`,
    `stretch_no` (the 1-based run number), `first_at`, `last_at`, `points` and `next_at` (the start
    of the next run).
    """
    (time_col,) = slices.order
    state = col("_state")
    boundaries_df = (
        slices.scan(
            points_df.withColumn("_state", struct(*value_cols)),
            _place=row_number(),
            _before=lag_struct("_state"),
            _after=lead_struct("_state", time_col),
        )
        .select(
            *slices.unit,
            time_col,
            "_state",
            "_place",
            (~state.eqNullSafe(col("_before._state"))).alias("_opens"),
            (~state.eqNullSafe(col("_after._state"))).alias("_closes"),
            col("_after")[time_col].alias("_next_at"),
        )
        .filter("_opens OR _closes")
    )
    end_cols = (time_col, "_place", "_next_at")
    paired_df = slices.scan(
        boundaries_df,
        stretch_no=running_sum(col("_opens").cast("int")),
        _end=lead_struct(*end_cols),
    )
    run_end = when(col("_closes"), struct(*end_cols)).otherwise(col("_end"))
    return paired_df.filter("_opens").select(
        *slices.keys,
        "stretch_no",
        "_state.*",
        col(time_col).alias("first_at"),
        run_end[time_col].alias("last_at"),
        (run_end["_place"] - col("_place") + 1).alias("points"),
        run_end["_next_at"].alias("next_at"),
    )


def exponential_moving_averages(
    points_df: DataFrame,
    slices: Slices,
    value_col: str,
    half_life_hours: Mapping[str, int],
) -> DataFrame:
    """Return the keys, time and `value_col`, plus one exponential moving average per half-life.

    Each average starts at the key's first value and then follows `w * previous + (1 - w) * value`,
    where `w` halves with every half-life since the previous point. This recurrence expands to the
    sum of all terms `(1 - w) * value` so far, each decayed by its age, so it can be computed as
    partial sums across slices.
    """
    (time_col,) = slices.order
    event_micros = unix_micros(time_col)
    df = slices.scan(points_df, _before=lag_struct(event_micros.alias("at")))
    scans = {}
    for name, hours in half_life_hours.items():
        decay = _ExponentialDecay(hours * MICROS_PER_HOUR, event_micros)
        weight = coalesce(
            -expm1(decay.exponent(col("_before.at"), event_micros)), lit(1.0)
        )
        df = decay.sum_in_slice(
            df.withColumn(name, weight * col(value_col)), slices, name
        )
        scans[name] = decay.sum_across_slices(name)
    return slices.scan(df, **scans).select(*slices.keys, time_col, value_col, *scans)


@dataclass(frozen=True)
class _ExponentialDecay:
    """Exponentially decayed sums. `half_life` and the row timestamp `now` are in microseconds."""

    half_life: int
    now: Column

    def exponent(self, start_time: Column, end_time: Column) -> Column:
        return math.log(0.5) * ((end_time - start_time) / self.half_life)

    def aged(self, state: Column, as_of: Column) -> Column:
        """Decay the state's `sum` from its timestamp `at` to `as_of`. Return 0 for a null state."""
        return coalesce(state["sum"] * exp(self.exponent(state["at"], as_of)), lit(0.0))

    def sum_in_slice(self, df: DataFrame, slices: Slices, column: str) -> DataFrame:
        """Replace the terms in `column` with their decayed running sum within the slice.

        Terms are scaled to a common reference time, the midpoint of their rescaling interval, so
        that a plain running sum can add them.
        """
        interval = _HALF_LIVES_PER_RESCALE * self.half_life
        midpoint = col("_middle")
        slice_window = Window.partitionBy(*slices.unit).orderBy(midpoint, *slices.order)
        interval_window = Window.partitionBy(*slices.unit, midpoint).orderBy(
            *slices.order
        )
        interval_sum = F.sum(
            self.aged(_decay_state(col(column), self.now), midpoint)
        ).over(interval_window)
        previous_state = lag("_era").over(slice_window)
        return (
            df.withColumn(
                "_middle", self.now - pmod(self.now, lit(interval)) + interval // 2
            )
            .withColumn("_era", _decay_state(interval_sum, midpoint))
            .withColumn("_ended", when(previous_state["at"] < midpoint, previous_state))
            .withColumn("_ended", last("_ended", ignorenulls=True).over(slice_window))
            .withColumn(
                column,
                sum(
                    self.aged(col(state_col), self.now)
                    for state_col in ("_era", "_ended")
                ),
            )
        )

    def sum_across_slices(self, column: str) -> WindowScan:
        """Build a scan that adds the decayed final sums of preceding slices to `column`."""

        def merge_preceding_states(final_states: Column, window: WindowSpec) -> Column:
            preceding = collect_list(final_states).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            as_of = lag(final_states).over(window)["at"]
            return _decay_state(
                aggregate(
                    preceding, lit(0.0), lambda acc, x: acc + self.aged(x, as_of)
                ),
                as_of,
            )

        return WindowScan(
            within_slice=lambda _: col(column),
            summary=lambda sort_key: max_by(
                _decay_state(col(column), self.now), sort_key
            ),
            across_slices=merge_preceding_states,
            combine=lambda local, carry: local + self.aged(carry, self.now),
        )


def _decay_state(total: Column, as_of: Column) -> Column:
    return struct(total.alias("sum"), as_of.alias("at"))
