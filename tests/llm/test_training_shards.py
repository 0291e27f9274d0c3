"""Test the keyed Feistel permutation and lossless round trips through binary shards."""

import zlib

import numpy as np
import pytest

from quotelake.llm.permutations import FeistelPermutation
from quotelake.llm.tokens import Vocabulary
from quotelake.llm.training_shards import (
    read_layout,
    read_sequences,
    write_training_shards,
)
from quotelake.session import session_settings
from tests.llm.corpus import (
    make_documents,
    random_text,
    collect_dicts,
    with_conflicting_columns,
    disable_broadcast_joins,
)

ROWS = [
    (None, "no id"),
    *((doc_id, random_text(doc_id, 7 * doc_id)) for doc_id in range(30)),
]
ROWS += [
    (30, None),
    (31, "twice é"),
    (31, "twice é"),
    (32, "<|endoftext|>"),
    (2**62, random_text(1, 20_000)),
]
SETTINGS = {"key": 7, "sequence_tokens": 64, "shard_sequences": 200}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards") / "with space"
    docs_df = with_conflicting_columns(make_documents(spark, ROWS))
    return output_dir, collect_dicts(
        write_training_shards(docs_df, str(output_dir), vocabulary, **SETTINGS)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(size):
    permutation = FeistelPermutation(size, key=-3)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        indices,
        *(FeistelPermutation(len(indices), key).forward(indices) for key in (0, 1)),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05


def test_inverting_permutation_restores_document_tokens(written, vocabulary):
    output_dir, _ = written
    layout = read_layout(str(output_dir))
    sequences = np.stack(list(read_sequences(str(output_dir))))
    token_stream = sequences[
        FeistelPermutation(layout.sequences, layout.key).forward(
            np.arange(layout.sequences)
        )
    ]
    encoded = vocabulary.open()[0]([text for _, text in ROWS if text])
    expected = [token for ids in encoded for token in (*ids, layout.end_token)]
    assert token_stream.ravel().tolist() == expected + [layout.end_token] * (
        -len(expected) % 64
    )


def test_index_has_valid_offset_and_checksum_for_every_sequence(written):
    output_dir, index = written
    layout = read_layout(str(output_dir))
    shards = [path.read_bytes() for path in sorted(output_dir.glob("*.bin"))]
    assert len(shards) == layout.shards > 2 and {
        len(shard) for shard in shards[:-1]
    } == {200 * 128}
    assert sorted(row["slot"] for row in index) == list(range(layout.sequences))
    assert sum(row["n_tokens"] for row in index) == layout.total_tokens
    for row in index:
        assert (
            zlib.crc32(shards[row["shard"]][row["byte_offset"] :][:128])
            == row["tokens_crc32"]
        )


def test_reader_resumes_from_given_slot(written):
    output_dir = str(written[0])
    assert np.array_equal(
        list(read_sequences(output_dir, 197, 3)),
        list(read_sequences(output_dir))[197::3],
    )


def test_shard_bytes_are_independent_of_query_plan(
    spark, written, vocabulary, tmp_path
):
    with disable_broadcast_joins(spark):
        docs_df = make_documents(spark, ROWS[::-1]).coalesce(1)
        write_training_shards(docs_df, str(tmp_path), vocabulary, waves=1, **SETTINGS)
    assert all(
        path.read_bytes() == (tmp_path / path.name).read_bytes()
        for path in written[0].glob("*.bin")
    )


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, vocabulary, tmp_path
):
    assert (
        collect_dicts(
            write_training_shards(make_documents(spark, []), str(tmp_path), vocabulary)
        )
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_shards(make_documents(spark, []), str(tmp_path), vocabulary)


def test_duplicate_rows_can_span_multiple_range_partitions(spark, vocabulary, tmp_path):
    rows = [(1, "first"), *[(2, "the same again")] * 300, (3, "last")]
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, multi_partition_conf):
        write_training_shards(make_documents(spark, rows), str(tmp_path), vocabulary)
    layout, (sequence,) = read_layout(str(tmp_path)), read_sequences(str(tmp_path))
    encoded = vocabulary.open()[0]([text for _, text in rows])
    expected = [token for ids in encoded for token in (*ids, layout.end_token)]
    assert sequence[: layout.total_tokens].tolist() == expected
