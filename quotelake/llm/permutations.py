"""A keyed permutation of 0 .. size - 1 that tasks can evaluate independently for any index."""

from dataclasses import dataclass

import numpy as np

from quotelake.llm.arrays import splitmix64

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network on the smallest even number of bits that holds `size` values.

    An out-of-range result is permuted again (cycle-walking). Every cycle returns to its in-range
    input, so the loop terminates, after fewer than four passes on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._step_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Invert the permutation, returning the original index at each position."""
        return self._walk(positions, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        key = splitmix64(np.array([self.key % 2**64], np.uint64))
        return splitmix64(key + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64))

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = numbers.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
