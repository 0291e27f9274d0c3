"""Suffix array over the word ids of one document shard."""

from collections.abc import Iterator

import numpy as np

from quotelake.llm.arrays import (
    split_ranges_by_size,
    lengths_to_offsets,
    run_start_mask,
    expand_run_lengths,
)

_OCCURRENCE_BATCH_SIZE = 1 << 20


class SuffixArray:
    """Suffix array over non-negative `tokens`, which must end with a unique sentinel."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find matches of at least `min_lengths` tokens for the `query` suffixes at `starts`.

        Yields (query positions, token positions, lengths) for matches that cannot be extended in
        either direction. Negative query tokens never match, and `query` must end with one.
        """
        low = self._bisect(query, starts, min_lengths, past_matches=False)
        counts = self._bisect(query, starts, min_lengths, past_matches=True) - low
        for batch in split_ranges_by_size(
            lengths_to_offsets(counts), _OCCURRENCE_BATCH_SIZE
        ):
            suffix_idx, match_idx = expand_run_lengths(counts[batch])
            query_pos = starts[batch][suffix_idx]
            token_pos = self.order[low[batch][suffix_idx] + match_idx]
            is_left_maximal = query[query_pos - 1] != self.tokens[token_pos - 1]
            query_pos = query_pos[is_left_maximal]
            token_pos = token_pos[is_left_maximal]
            yield query_pos, token_pos, self._shared(
                query, query_pos, token_pos, len(query) - query_pos
            )

    def _bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_matches: bool,
    ) -> np.ndarray:
        """Binary search all patterns at once for lower bounds (upper bounds if `past_matches`)."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            query_pos = starts[active]
            token_pos = self.order[middle]
            length = lengths[active]
            prefix_length = self._shared(query, query_pos, token_pos, length)
            is_smaller = (
                self.tokens[token_pos + prefix_length]
                < query[query_pos + prefix_length]
            )
            sorts_before = np.where(prefix_length == length, past_matches, is_smaller)
            low[active[sorts_before]] = middle[sorts_before] + 1
            high[active[~sorts_before]] = middle[~sorts_before]
        return low

    def _shared(
        self,
        query: np.ndarray,
        query_pos: np.ndarray,
        token_pos: np.ndarray,
        limit: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix length for each position pair, capped at `limit`."""
        lengths = np.zeros(len(query_pos), np.int64)
        active = np.arange(len(query_pos))
        offset = 0
        while len(active):
            is_equal = (
                query[query_pos[active] + offset]
                == self.tokens[token_pos[active] + offset]
            )
            active = active[is_equal & (offset < limit[active])]
            offset += 1
            lengths[active] = offset
        return lengths


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only the tied suffixes in each round."""
    size = len(tokens)
    token_bits = max(8, int(tokens.max()).bit_length())
    prefix_length = 63 // token_bits
    padded = np.concatenate([tokens, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << token_bits | padded[offset : offset + size]

    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order
