"""NumPy and Arrow helpers for executor-side batch processing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Processing a batch uses tens of times its size in memory.
BATCH_BYTES = 3 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def split_ranges_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive runs up to `max_size` in total. Longer runs are yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, using "" for nulls and replacement characters for invalid UTF-8."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") if value else "" for value in values]


def rebatch_by_bytes[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], max_bytes: int = BATCH_BYTES
) -> Iterator[Batch]:
    """Split text arrays, or batches with a `text` column, into about `max_bytes` of text each."""
    for batch in batches:
        if len(batch):
            _, offsets = flatten_text_bytes(
                batch["text"] if isinstance(batch, pa.RecordBatch) else batch
            )
            yield from (
                batch[row_slice]
                for row_slice in split_ranges_by_size(offsets, max_bytes)
            )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte `offsets`, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_hash_list_array(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Group unsigned hashes into lists of the given lengths, viewed as signed longs for Spark."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), hashes.view(np.int64)
    )
