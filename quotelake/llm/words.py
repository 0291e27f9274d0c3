"""Vectorised word splitting and hashing for text batches, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    expand_run_lengths,
    flatten_text_bytes,
    splitmix64,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word i is `data[starts[i]:ends[i]]`. Text t contains the words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = False) -> "Words":
        """Split texts on the ASCII `separators`, lowercasing A-Z if `lower` is set."""
        raw, offsets = flatten_text_bytes(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(
            raw.tobytes().translate(table.lower() if lower else table), np.uint8
        )
        in_word = data != _SPACE
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[:-1] & in_word[1:]
        is_continuation[offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        word_bytes = self.data[self.data != _SPACE]
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        word_idx, block_idx = expand_run_lengths((lengths - 1) >> 3)
        block_offsets = 8 * (block_idx + 1)
        block_lengths = np.minimum(lengths[word_idx] - block_offsets, 8)
        tail_blocks = (
            blocks[self.starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        np.add.at(hashes, word_idx, splitmix64(tail_blocks ^ splitmix64(block_offsets)))
        return splitmix64(hashes + lengths.view(np.uint64))


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of their text."""
    if not len(word_hashes):
        return word_hashes
    positions = np.arange(len(word_hashes)) + (ngram_size - 1) * text_indices
    length = positions[-1] + 1
    padded = np.zeros(length + ngram_size, np.uint64)
    padded[positions] = word_hashes
    ngram_hashes = np.zeros(length, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += padded[offset : offset + length]
    return splitmix64(ngram_hashes[positions])
