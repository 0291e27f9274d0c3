"""Exact token counts and ids from a public tokenizer, computed in Arrow batches sized by bytes.

Texts are split at *safe boundaries* that no token can span: before whitespace that follows a
visible character. This avoids passing long texts to the tokenizer whole, and lets repeated pieces
(most words) be cached and encoded once per task.
"""

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from quotelake.llm.arrays import (
    split_ranges_by_size,
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    flatten_text_bytes,
)

# Pre-tokenization regex for the byte-level BPE vocabularies in `.tiktoken` rank files.
BYTE_PAIR_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BYTES_PER_ENCODE_CALL = 64 << 10
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32
_BOUNDARY_PROBE_TEXT = (
    "It's one of the 1,024 naïve  tests: (a) \n b.\tOf the rest, in the end.\n\n"
    "Lines:\n- one,\n- two;\r\nf() {\n\t3\n}\n文。\n字 "
)

# Candidate sets of split characters, largest first: some languages and most lists have few spaces.
_BOUNDARY_CANDIDATES = (b" \t\n\r", b" ")

BatchEncoder = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialized with each task so executors need no file access."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a `.json` (tokenizers), `.model` (sentencepiece) or `.tiktoken` file.

        `folder` defaults to the environment variable TOKENIZER_DIR, else the working directory.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model", ".tiktoken"):
            raise ValueError(f"not a known kind of tokenizer file: {name}")
        return cls(path.suffix, path.read_bytes())

    def open(self) -> tuple[BatchEncoder, int]:
        """Return a single-threaded batch encoder and the vocabulary size.

        The encoder does not pad, truncate or add special tokens.
        """
        if self.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: model.encode(texts, num_threads=1), model.vocab_size()
        if self.suffix == ".tiktoken":
            lines = map(bytes.split, self.content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            bpe = tiktoken.Encoding(
                "ranks",
                pat_str=BYTE_PAIR_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return lambda texts: list(map(bpe.encode_ordinary, texts)), bpe.n_vocab

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> list[list[int]]:
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [encoding.ids for encoding in encodings]

        return encode, tokenizer.get_vocab_size()


class Encoder:
    """Per-task tokenizer that splits texts only at `boundaries` validated on a probe text."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode, _ = vocabulary.open()
        # SentencePiece prepends a space to its input.
        self._adds_space = vocabulary.suffix == ".model"
        self._known: dict[bytes, bytes] = {}
        for boundaries in (*_BOUNDARY_CANDIDATES, b""):
            self.boundaries = boundaries
            piecewise_ids, _ = self.ids(pa.array([_BOUNDARY_PROBE_TEXT]))
            if [piecewise_ids.tolist()] == self._encode([_BOUNDARY_PROBE_TEXT]):
                break

    @property
    def splits(self) -> bool:
        """Whether texts are split before encoding. False if tokens can span spaces."""
        return bool(self.boundaries)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        encoded, piece_indices, piece_offsets = self._pieces(texts)
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        return np.diff(lengths_to_offsets(token_counts[piece_indices])[piece_offsets])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        encoded, piece_indices, piece_offsets = self._pieces(texts)
        data, offsets = flatten_text_bytes(
            pa.array(encoded, pa.large_binary()).take(piece_indices)
        )
        return data.view(np.uint32), offsets[piece_offsets] // 4

    def _pieces(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Split texts into pieces and encode each distinct piece, using the cache where possible.

        Returns the packed token ids of the distinct pieces, the dictionary index of every piece,
        and each text's offsets into those indices.
        """
        if self._adds_space:
            texts = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        data, offsets = flatten_text_bytes(texts)
        split_offsets = find_safe_split_offsets(data, offsets, self.boundaries)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, distinct))
        uncached = [idx for idx, ids in enumerate(encoded) if ids is None]
        prefix_length = int(self._adds_space)
        for chunk in split_ranges_by_size(
            lengths_to_offsets([len(distinct[i]) for i in uncached]),
            _BYTES_PER_ENCODE_CALL,
        ):
            batch = [
                piece[prefix_length:].decode(errors="replace")
                for piece in distinct[uncached[chunk]]
            ]
            cache_has_capacity = len(self._known) < _MAX_CACHED_PIECES
            for idx, ids in zip(uncached[chunk], self._encode(batch), strict=True):
                encoded[idx] = array("I", ids).tobytes()
                if cache_has_capacity and len(distinct[idx]) <= _MAX_CACHED_PIECE_BYTES:
                    self._known[distinct[idx]] = encoded[idx]
        return (
            encoded,
            pieces.indices.to_numpy(),
            np.searchsorted(split_offsets, offsets),
        )


def find_safe_split_offsets(
    data: np.ndarray, offsets: np.ndarray, boundaries: bytes = b" "
) -> np.ndarray:
    """Return the byte offsets at which concatenated UTF-8 texts can safely be split.

    These are the text `offsets` plus the positions of interior `boundaries` characters that
    follow a character known to be visible.
    """
    control_or_space_pos = np.flatnonzero(data <= ord(" "))
    candidates = control_or_space_pos[
        np.isin(data[control_or_space_pos], list(boundaries))
    ]
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace only uses the lead bytes C2, E1, E2 and E3.
    follows_visible = (prev1 > 0x20) & (prev1 < 0x7F)
    follows_visible |= (
        (prev2 > 0xC2) & (prev2 < 0xE0)
        | (prev3 > 0xE3) & (prev3 < 0xEF)
        | (prev3 == 0xE0)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates[follows_visible]] = True
    is_split[offsets - 1] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the token count of `text`, or 0 for null. Only counts are sent back to the JVM."""

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in rebatch_by_bytes(batches):
            encoder = encoder or Encoder(vocabulary)
            yield pa.array(encoder.lengths(texts))

    return n_tokens(text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute `n_bytes` and `n_tokens` for every row, including duplicates and null ids.

    Both are 0 for null and empty texts. No BOS or EOS token is added. Special-token strings in a
    text get the tokenizer library's default handling; rank files define none. A span with no safe
    boundary is encoded whole, regardless of its length.
    """
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    )
