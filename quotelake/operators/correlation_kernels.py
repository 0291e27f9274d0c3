"""NumPy kernels for the correlation search. This module depends on nothing else in the package."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

WINDOW_DAYS = 14
WINDOW_STRIDE = 7

HASHED_SCHEMA = "id string, first_day int, coarse binary, buckets array<bigint>"
PAIR_SCHEMA = "id_a string, id_b string"

_FLOAT16_PEAK = 30_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hash_series(
    batches: Iterator[pa.RecordBatch], num_bits: int, num_tables: int
) -> Iterator[pa.RecordBatch]:
    """Compute LSH buckets and a float16 approximation for each series (`id`, `days`, `values`)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        series_indices = batch["days"].value_parent_indices().to_numpy()
        days = batch["days"].flatten().to_numpy()
        values = batch["values"].flatten().to_numpy()
        starts = np.flatnonzero(np.diff(series_indices, prepend=-1))
        quantised = list(map(_quantise_to_float16, np.split(values, starts[1:])))
        packed_series = map(_pack_dense_series, np.split(days, starts[1:]), quantised)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "first_day": days[starts],
                "coarse": pa.array(packed_series, pa.binary()),
                "buckets": _compute_lsh_buckets(
                    series_indices,
                    days,
                    np.concatenate(quantised),
                    num_bits,
                    num_tables,
                ),
            }
        )


def _quantise_to_float16(values: np.ndarray) -> np.ndarray:
    """Centre and rescale `values` to fit float16. Correlation is invariant to offset and scale."""
    centred = values - np.median(values)
    return (centred / np.abs(centred).max() * _FLOAT16_PEAK).astype(np.float16)


def _pack_dense_series(days: np.ndarray, halves: np.ndarray) -> bytes:
    """Serialise a series as one float16 per day in its date range, with NaN for missing days."""
    dense = np.full(days[-1] - days[0] + 1, np.nan, np.float16)
    dense[days - days[0]] = halves
    return dense.tobytes()


def _compute_lsh_buckets(
    series_indices: np.ndarray,
    days: np.ndarray,
    values: np.ndarray,
    num_bits: int,
    num_tables: int,
) -> pa.Array:
    """Return the LSH buckets of each series for every window in which it is not constant."""
    buckets = [[] for _ in range(series_indices[-1] + 1)]
    stride_indices = np.unique(days // WINDOW_STRIDE)
    for window in np.union1d(stride_indices, stride_indices - 1).tolist():
        offsets = days - window * WINDOW_STRIDE
        in_window = (offsets >= 0) & (offsets < WINDOW_DAYS)
        window_series, row_indices = np.unique(
            series_indices[in_window], return_inverse=True
        )
        window_values = np.full((len(window_series), WINDOW_DAYS), np.nan)
        window_values[row_indices, offsets[in_window]] = values[in_window]
        keys, has_variance = _compute_window_buckets(
            window_values, window, num_bits, num_tables
        )
        for series_idx, series_keys in zip(
            window_series[has_variance], keys[has_variance].tolist(), strict=True
        ):
            buckets[series_idx] += series_keys
    return pa.array(buckets, pa.list_(pa.int64()))


def _compute_window_buckets(
    window_values: np.ndarray, window: int, num_bits: int, num_tables: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bucket key in every hash table, and a mask of the non-constant rows.

    A key encodes the signs of `num_bits` random projections. Float16 values multiplied by small
    integers sum without rounding error, so all tasks compute the same signs.
    """
    count = np.isfinite(window_values).sum(axis=1, keepdims=True)
    centred = np.nan_to_num(
        window_values * count - np.nansum(window_values, axis=1, keepdims=True)
    )
    normals = np.random.default_rng(abs(window)).normal(
        size=(WINDOW_DAYS, num_tables * num_bits)
    )
    planes = np.clip(np.round(8 * normals), -31, 31)
    codes = (centred @ planes > 0).reshape(-1, num_tables, num_bits) @ (
        1 << np.arange(num_bits)
    )
    return (
        (window * num_tables + np.arange(num_tables)) << num_bits
    ) + codes, centred.any(axis=1)


def screen_tile(
    tile: pa.Table,
    min_correlation: float,
    min_days: int,
    num_bits: int,
    num_tables: int,
) -> pa.Table:
    """Return candidate pairs from a tile's two blocks, by float16 correlation on overlapping days.

    To avoid duplicates, a pair is emitted only by its first shared bucket.
    """
    first_days = tile["first_day"].to_numpy()
    matrix = _align_series(first_days, tile["coarse"].to_pylist())
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)

    has_value = np.isfinite(matrix).astype(np.float64)
    filled = np.nan_to_num(matrix)
    x = filled[left]
    has_x = has_value[left]
    y = filled[right].T
    has_y = has_value[right].T
    count = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    covariance = count * (x @ y) - sum_x * sum_y
    variance_product = (count * (x**2 @ has_y) - sum_x**2) * (
        count * (has_x @ y**2) - sum_y**2
    )
    is_candidate = (
        (count >= min_days)
        & (covariance > 0)
        & (covariance**2 >= min_correlation**2 * variance_product)
    )

    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate, 1) if low_block == high_block else is_candidate
    )
    pairs = np.stack([left[left_idx], right[right_idx]])
    bucket = tile["bucket"][0].as_py()
    first_day = int(first_days.min())
    left_idx, right_idx = _deduplicate_pairs_across_buckets(
        pairs, matrix, first_day, bucket, num_bits, num_tables
    )
    return pa.table(
        {"id_a": tile["id"].take(left_idx), "id_b": tile["id"].take(right_idx)}
    )


def _deduplicate_pairs_across_buckets(
    pairs: np.ndarray,
    matrix: np.ndarray,
    first_day: int,
    bucket: int,
    num_bits: int,
    num_tables: int,
) -> np.ndarray:
    """Drop the row `pairs` that also collide in a lower-numbered bucket.

    Recomputing the hashes is cheaper than shuffling the bucket lists.
    """
    for window in range(
        first_day // WINDOW_STRIDE - 1, (bucket >> num_bits) // num_tables + 1
    ):
        if not pairs.size:
            break
        row_indices, inverse_indices = np.unique(pairs, return_inverse=True)
        left_idx, right_idx = inverse_indices.reshape(2, -1)
        days = window * WINDOW_STRIDE - first_day + np.arange(WINDOW_DAYS)
        in_bounds = (days >= 0) & (days < matrix.shape[1])
        window_values = np.where(
            in_bounds, matrix[np.ix_(row_indices, days * in_bounds)], np.nan
        )
        keys, has_variance = _compute_window_buckets(
            window_values, window, num_bits, num_tables
        )
        collided = np.zeros(len(left_idx), bool)
        for table_keys in keys.T:
            collided |= (table_keys[left_idx] == table_keys[right_idx]) & (
                table_keys[left_idx] < bucket
            )
        pairs = pairs[:, ~(collided & has_variance[left_idx] & has_variance[right_idx])]
    return pairs


def _align_series(first_days: np.ndarray, packed_series: list[bytes]) -> np.ndarray:
    """Unpack float16 series into a matrix with one row per series and one column per day."""
    rows = [np.frombuffer(packed, np.float16) for packed in packed_series]
    starts = first_days - first_days.min()
    matrix = np.full((len(rows), max(starts + [len(row) for row in rows])), np.nan)
    for row_idx, (start, row) in enumerate(zip(starts, rows, strict=True)):
        matrix[row_idx, start : start + len(row)] = row
    return matrix
