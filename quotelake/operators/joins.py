"""Null-safe joins, and joins and group aggregates that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from quotelake.functions.common import ColumnOrName
from quotelake.session import shuffle_partitions

MAX_SALTS = 64

# Keys of this size, as measured by `_estimate_key_bytes`, produce a hash table of about 10 MB,
# Spark's default broadcast threshold.
_MAX_BROADCAST_KEY_BYTES = 4 * 2**20
_BYTES_PER_ENTRY = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: ColumnOrName,
) -> DataFrame:
    """Join a wide `df` to a narrow `lookup_df`, salting to distribute hot keys across tasks.

    Rows are salted by the hash of `spread_by`. Lookup rows are replicated only for the salts that
    occur for their key, so a key with one row needs one copy. The keys of `df` are read twice.
    """
    num_salts = min(shuffle_partitions(df.sparkSession), MAX_SALTS)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    # Spark underestimates a compressed or exploded lookup, and would broadcast even a large one.
    replicated_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def not_yet_stored(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch_df` whose key is not in `stored_df`. Batch keys must be unique.

    An anti join cannot broadcast its left side, so on its own it would shuffle all of `stored_df`
    even for a tiny batch. Finding the matching keys first lets Spark broadcast a small batch and
    stream the stored table. For a larger batch, the stored keys are deduplicated before the join
    to avoid skew.

    This triggers an action to measure the batch's keys. Spark estimates their size as a fraction
    of the compressed rows, and would otherwise build a hash table many times its broadcast
    threshold on the driver.
    """
    stored_keys_df = stored_df.select(*keys).distinct()
    batch_keys_df = batch_df.select(*keys)
    if _estimate_key_bytes(batch_keys_df) <= _MAX_BROADCAST_KEY_BYTES:
        matched_df = null_safe_join(stored_keys_df, batch_keys_df, keys, "left_semi")
    else:
        # Spark could push a semi join below `distinct`, where a hot key would overload one task.
        matched_df = null_safe_join(
            stored_keys_df, batch_keys_df.hint("merge"), keys, "inner"
        ).hint("merge")
    return null_safe_join(batch_df, matched_df, keys, "left_anti")


def _estimate_key_bytes(keys_df: DataFrame) -> int:
    """Estimate the size of the keys in bytes: their string length plus hash table overhead."""
    key_text = concat_ws("", *(col(name).cast("string") for name in keys_df.columns))
    return keys_df.agg(F.sum(octet_length(key_text) + _BYTES_PER_ENTRY)).first()[0] or 0


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    spread_by: str,
) -> DataFrame:
    """Add `output_col`, the `agg_func` (`F.sum`, `F.min` or `F.max`) of `value` over each group.

    This is a skew-safe equivalent of `agg_func(value).over(Window.partitionBy(*keys))`. Rows are
    salted by the hash of `spread_by`, so the final step merges only one partial aggregate per salt.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    aggregates_df = (
        salted_df.groupBy(*keys, "_salt")
        .agg(agg_func(value).alias(output_col))
        .withColumn(output_col, agg_func(output_col).over(Window.partitionBy(*keys)))
    )
    return null_safe_join(salted_df, aggregates_df, [*keys, "_salt"], "inner").drop(
        "_salt"
    )
