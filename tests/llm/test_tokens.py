"""Test chunked encoding against the tokenizer libraries' full-text encoding."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from quotelake.llm.arrays import flatten_text_bytes
from quotelake.llm.tokens import (
    Encoder,
    Vocabulary,
    count_tokens,
    find_safe_split_offsets,
)
from tests.llm.corpus import (
    make_documents,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import values

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\u00a0\u1680\u2003\u2028\u3000\ufeff\u0301.'é中ก😀▁",
    " ",
    " ",
    "  ",
]
FRAGMENTS += ["the", "The", "'s", "12", "<|endoftext|>", "<s>"]


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_50k.tiktoken",
    ],
)
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(name)
    vocabulary = Vocabulary.load(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=i % 25)) for i in range(3000)]
    expected = vocabulary.open()[0](texts)
    encoder = Encoder(vocabulary)
    token_ids, offsets = encoder.ids(pa.array(texts))
    assert encoder.splits
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected
    assert encoder.lengths(pa.array([*texts, None])).tolist() == [
        *map(len, expected),
        0,
    ]
    assert encoder.lengths(pa.array([None, ""])).tolist() == [0, 0]


def test_text_is_not_split_when_tokens_span_spaces():
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a b": 1}, unk_token="?")
    )
    encoder = Encoder(Vocabulary(".json", tokenizer.to_str().encode()))
    assert encoder.ids(pa.array(["a b", "", "a b c"]))[0].tolist() == [1, 0]


def test_count_tokens_handles_edge_cases(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    long_text = random_text(1, 100_000)
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>"),
        (3, "a<|endoftext|>"),
        (4, long_text),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, rows)), vocabulary
    )
    long_token_count = len(vocabulary.open()[0]([long_text])[0])
    assert values(counts_df) == [
        (None, 2, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 14, 2),
        (3, 14, 2),
        (4, len(long_text), long_token_count),
    ]
    assert collect_dicts(count_tokens(make_documents(spark, []), vocabulary)) == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_long_texts_without_spaces_are_split_at_line_breaks(name):
    vocabulary = Vocabulary.load(name)
    text = "第一行。\r\n\n二\t三\n" * 2_000
    encoder = Encoder(vocabulary)
    split_offsets = find_safe_split_offsets(
        *flatten_text_bytes(pa.array([text])), encoder.boundaries
    )
    assert max(split_offsets[1:] - split_offsets[:-1]) < 20
    assert [encoder.ids(pa.array([text]))[0].tolist()] == vocabulary.open()[0]([text])
