"""Parity sketches of shingle sets, computed for a batch of texts inside a task.

Every shingle is XORed into its set's sketch, so shingles that two sets share cancel out and
each remaining shingle changes at most one position. That gives two lower bounds on the size of
the symmetric difference:

- the Hamming distance of the *bit sketches*, in which a shingle flips one bit;
- the number of unequal *blocks*, where a shingle is XORed into one of many 64-bit blocks.

The number of blocks depends on the size band, so that only sets of similar size are compared.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    expand_run_lengths,
    splitmix64,
)
from quotelake.llm.words import WHITESPACE, Words, hash_ngrams

SKETCH_LONGS = 16


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in one flat array, with the set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of `width` lowercased words. A shorter text yields a single shingle."""
        words = Words.split(texts, WHITESPACE, lower=True)
        text_idx, positions = expand_run_lengths(words.counts)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        is_start = positions < counts[text_idx]
        hashes = hash_ngrams(words.hashes(), text_idx, width)[is_start]
        text_idx = text_idx[is_start]
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        is_distinct = run_start_mask(hashes) | run_start_mask(text_idx)
        return cls(
            hashes[is_distinct],
            np.bincount(text_idx[is_distinct], minlength=len(texts)),
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        halves = [
            _xor_runs(hashes, self.sizes)
            for hashes in (self.hashes, splitmix64(self.hashes))
        ]
        return np.column_stack(halves)

    def bit_sketches(self) -> np.ndarray:
        """Return the bit sketches as a flat array of SKETCH_LONGS longs per set."""
        n_bits = 64 * SKETCH_LONGS
        sketch_offsets = np.repeat(np.arange(len(self.sizes)) * n_bits, self.sizes)
        bit_idx = sketch_offsets + (self.hashes % n_bits).view(np.int64)
        flip_counts = np.bincount(bit_idx, minlength=len(self.sizes) * n_bits)
        return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


@dataclass(frozen=True)
class Blocks:
    """The block keys of each *entry*: a set in its own size band or in that of a larger candidate.

    An entry differs from a similar entry in at most `reach` blocks. By the pigeonhole principle,
    their first `reach + n` blocks, in any global order, have n in common (prefix filtering).
    `keys` are in such an order, by descending shingle count, since the fullest blocks are the
    least likely to be shared.
    """

    owner: np.ndarray
    band: np.ndarray
    reach: np.ndarray
    margin: np.ndarray
    filled: np.ndarray
    first_key: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, percent: int) -> "Blocks":
        """Build the block keys, skipping sets too small to match anything but exact duplicates."""

        def max_distance(size: np.ndarray) -> np.ndarray:
            return size * (100 - percent) // percent

        min_band = _size_bands(sets.sizes)
        max_band = _size_bands(sets.sizes * 100 // percent)
        set_idx, band_offset = expand_run_lengths(
            np.where(max_distance(sets.sizes) > 0, max_band - min_band + 1, 0)
        )
        band = min_band[set_idx] + band_offset
        size = sets.sizes[set_idx]
        band_max_distance = max_distance((1 << band) - 1)
        n_blocks = band_max_distance * 3 // 2 + 16
        offsets = lengths_to_offsets(n_blocks)

        entry_idx, positions = expand_run_lengths(size)
        hashes = sets.hashes[
            lengths_to_offsets(sets.sizes)[set_idx][entry_idx] + positions
        ]
        # The high bits select the block, so sorted hashes are already grouped by block.
        block_idx = offsets[entry_idx] + (
            (hashes >> 34).view(np.int64) * n_blocks[entry_idx] >> 30
        )
        block_sizes = np.bincount(block_idx, minlength=offsets[-1])

        entry_idx, block_pos = expand_run_lengths(n_blocks)
        keys = _xor_runs(splitmix64(hashes), block_sizes) ^ splitmix64(
            band[entry_idx] << 40 | block_pos
        )
        order = np.argsort(entry_idx * 64 - np.minimum(block_sizes, 63), kind="stable")
        n_filled = np.bincount(entry_idx[block_sizes > 0], minlength=len(set_idx))
        return cls(
            set_idx,
            band,
            max_distance(size),
            band_max_distance // 12 + 2,
            n_filled,
            offsets[:-1],
            keys[order],
        )

    def leading(self, counts: np.ndarray) -> np.ndarray:
        """Return the first `counts[i]` keys of each entry i as a flat array."""
        entry_idx, positions = expand_run_lengths(counts)
        return self.keys[self.first_key[entry_idx] + positions]


def _size_bands(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _xor_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    prefix_xor = np.concatenate(
        [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(values)]
    )
    boundary_xor = prefix_xor[lengths_to_offsets(counts)]
    return boundary_xor[1:] ^ boundary_xor[:-1]
