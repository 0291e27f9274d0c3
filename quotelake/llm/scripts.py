"""Tokenize text into runs of letters from one Unicode script and hash their character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    decode_texts,
    expand_run_lengths,
    flatten_text_bytes,
)

# The Unicode ranges that hold the letters of each script. Other letters share a fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Index 0 is reserved for non-letters.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
MAX_NGRAM_SIZE = 4

_MARK = N_SCRIPTS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ScriptWords:
    """The words of a batch of texts, concatenated at the code point offsets `text_starts`.

    Word i begins at `starts[i]` and has `lengths[i]` code points. `numbers[i]` is the dictionary
    index of its lowercase form. `letters`, `sizes` and `scripts` describe the dictionary entries.
    """

    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    letters: np.ndarray
    sizes: np.ndarray
    scripts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "ScriptWords":
        """Tokenize texts, appending a space to each. Combining marks join the preceding letter."""
        strings = decode_texts(texts)
        code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
        unique_points = np.flatnonzero(np.bincount(code_points)).tolist()
        script_table, lower_table = (
            np.zeros(unique_points[-1] + 1, dtype) for dtype in (np.uint8, np.uint32)
        )
        script_table[unique_points] = list(map(_get_script_index, unique_points))
        lower_table[unique_points] = [
            ord(chr(point).lower()[0]) for point in unique_points
        ]
        script_ids = script_table[code_points]
        if _MARK in script_table:
            base_idx = np.maximum.accumulate(
                np.where(script_ids == _MARK, -1, np.arange(len(script_ids)))
            )
            script_ids = script_ids[base_idx]

        run_starts = np.flatnonzero(run_start_mask(script_ids))
        is_word = script_ids[run_starts[:-1]] > 0
        starts = run_starts[:-1][is_word]
        lengths = np.diff(run_starts)[is_word]
        lowercased = lower_table[code_points[script_ids > 0]]
        words = to_binary_array(
            lowercased, 4 * lengths_to_offsets(lengths)
        ).dictionary_encode()
        letters, offsets = flatten_text_bytes(words.dictionary)
        word_ids = words.indices.to_numpy()
        scripts = np.zeros(len(words.dictionary), np.uint8)
        scripts[word_ids] = script_ids[starts]
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
        sizes = np.diff(offsets) // 4
        return cls(
            text_starts,
            starts,
            lengths,
            word_ids,
            letters.view(np.uint32),
            sizes,
            scripts,
        )

    def grams(self, n_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `n_bits`-bit hashes and their count per distinct word, for each n-gram length.

        Words are padded with a space on each side so prefixes and suffixes are separate features.
        """
        word_idx, positions = expand_run_lengths(self.sizes + 2)
        remaining = self.sizes[word_idx] + 2 - positions
        padded = np.full(len(word_idx) + MAX_NGRAM_SIZE, ord(" "), np.uint32)
        padded[: len(word_idx)][(positions > 0) & (remaining > 1)] = self.letters
        hashes = np.ones(len(word_idx), np.uint32)
        for length in range(1, MAX_NGRAM_SIZE + 1):
            hashes ^= hashes >> 15
            hashes = (
                hashes + padded[length - 1 : len(word_idx) + length - 1]
            ) * _HASH_MULTIPLIER
            # A word that is too short yields one n-gram, padded by the next word's leading space.
            is_valid = (remaining >= length) | (positions == 0)
            yield hashes[is_valid] >> (32 - n_bits), np.maximum(
                self.sizes + 3 - length, 1
            )


def _get_script_index(point: int) -> int:
    category = unicodedata.category(chr(point))[0]
    if category != "L":
        return _MARK if category == "M" else 0
    for index, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(first <= point <= last for first, last in ranges):
            return index
    return N_SCRIPTS - 1
