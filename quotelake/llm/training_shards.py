"""Store token ids in training order for sequential, resumable reads.

Documents are concatenated in `doc_id` order, each followed by an end token, and the token stream
is split into fixed-length sequences. A keyed permutation assigns each sequence a global *slot*.
Each shard file holds a range of slots as raw little-endian ids at a fixed stride, so a slot's
file and byte offset can be computed directly. The output depends only on the documents and the
settings, not on Spark's partitioning.
"""

import itertools
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from quotelake.folders import Folder
from quotelake.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    expand_run_lengths,
    flatten_text_bytes,
)
from quotelake.llm.frames import (
    long_array,
    materialise_to_parquet,
    select_texts_with_hash,
    workspace,
)
from quotelake.llm.permutations import FeistelPermutation
from quotelake.llm.tokens import Encoder, Vocabulary

MANIFEST_FILE_NAME = "manifest.json"

_TOKEN_SCHEMA = "doc_id bigint, first_token bigint, n_tokens bigint, tokens binary"
_FRAGMENT_SCHEMA = "slot bigint, first_token bigint, doc_id bigint, tokens binary"
_INDEX_COLUMNS = (
    "slot",
    "shard",
    "byte_offset",
    "sequence_no",
    "n_tokens",
    "n_docs",
    "first_doc_id",
    "last_doc_id",
    "tokens_crc32",
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored in its manifest."""

    total_tokens: int
    sequence_tokens: int
    shard_sequences: int
    token_type: str
    end_token: int
    key: int

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.total_tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        """The number of shard files. All but the last are full."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.token_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.token_bytes


def write_training_shards(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    key: int = 0,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    end_token: int | None = None,
    waves: int = 2,
) -> DataFrame:
    """Write the shards to a new folder and return their index, which has one row per sequence.

    `end_token` defaults to the first id after the vocabulary and also pads the last sequence.
    Null and empty texts are skipped, and duplicate rows are kept. Null ids sort first, and rows
    with the same id are ordered by text hash. Empty input produces a manifest and no shards.

    Shards are written in `waves` passes, so shuffle files hold only one pass's tokens at a time.
    The manifest is written last; a folder without it is incomplete. `location` must be accessible
    to both Hadoop and PyArrow.
    """
    if min(sequence_tokens, shard_sequences, waves) < 1:
        raise ValueError("sequence_tokens, shard_sequences and waves must be positive")
    folder = Folder(docs.sparkSession, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    folder.create()
    _, vocab_size = vocabulary.open()
    end_token = vocab_size if end_token is None else end_token
    token_type = "<u2" if max(vocab_size - 1, end_token) < 2**16 else "<u4"

    with workspace(docs.sparkSession) as stage:
        encode = partial(_encode, vocabulary, end_token, token_type)
        encoded = _range_partition_texts(docs).mapInArrow(encode, _TOKEN_SCHEMA)
        with_offsets, total_tokens = _assign_global_token_offsets(
            stage(encoded.withColumn("range", spark_partition_id()))
        )

        layout = ShardLayout(
            total_tokens, sequence_tokens, shard_sequences, token_type, end_token, key
        )
        fragments = with_offsets.mapInArrow(
            partial(_split_at_sequence_boundaries, layout), _FRAGMENT_SCHEMA
        )
        shards_per_wave = max(1, math.ceil(layout.shards / waves))
        write = partial(_write_shard, layout, folder.uri)
        wave_indexes = []
        for first_shard in range(0, max(1, layout.shards), shards_per_wave):
            partition_id = expr(
                f"CAST(slot DIV {shard_sequences} - {first_shard} AS int)"
            )
            index = (
                fragments.filter(partition_id.between(0, shards_per_wave - 1))
                .repartitionById(shards_per_wave, partition_id)
                .sortWithinPartitions("slot", "first_token")
                .mapInArrow(
                    write, ", ".join(f"{name} bigint" for name in _INDEX_COLUMNS)
                )
            )
            wave_indexes.append(
                materialise_to_parquet(
                    index, f"{folder.location}/index/first_shard={first_shard}"
                )
            )

    fs, path = _storage(folder.uri)
    with fs.open_output_stream(f"{path}/{MANIFEST_FILE_NAME}") as manifest:
        manifest.write(json.dumps(asdict(layout), indent=2).encode())
    return reduce(lambda acc, df: acc.union(df), wave_indexes)


def read_layout(location: str) -> ShardLayout:
    """Read the shard manifest from `location`, a URI or an absolute path."""
    fs, path = _storage(location)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE_NAME}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(
    location: str, start: int = 0, step: int = 1
) -> Iterator[np.ndarray]:
    """Yield every `step`-th training sequence, beginning at slot `start`.

    To resume after k sequences, worker w of n passes `start=k + w` and `step=n`.
    """
    layout = read_layout(location)
    fs, path = _storage(location)
    slots = range(start, layout.sequences, step)
    for shard, shard_slots in itertools.groupby(
        slots, lambda slot: slot // layout.shard_sequences
    ):
        with fs.open_input_file(_shard_path(path, shard)) as file:
            for slot in shard_slots:
                offset = slot % layout.shard_sequences * layout.stride
                yield np.frombuffer(
                    file.read_at(layout.stride, offset), layout.token_type
                )


def _storage(location: str) -> tuple[FileSystem, str]:
    """Resolve the filesystem and path, adding the URI escapes PyArrow expects but Hadoop omits."""
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, ":/@")
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _range_partition_texts(docs: DataFrame) -> DataFrame:
    """Range-partition and sort texts. Rows sharing an id, even duplicates, can span partitions."""
    texts = (
        select_texts_with_hash(docs)
        .filter(col("text") != "")
        .withColumn("origin", spark_partition_id())
    )
    return (
        texts.repartitionByRange("doc_id", "text_hash", "origin")
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "text")
    )


def _assign_global_token_offsets(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Convert partition-local `first_token` offsets to global ones; also return the token total."""
    partition_totals = dict(encoded.groupBy("range").sum("n_tokens").collect())
    sizes = (
        partition_totals.get(i, 0) for i in range(max(partition_totals, default=0) + 1)
    )
    partition_offsets = [0, *itertools.accumulate(sizes)]
    first_token = long_array(partition_offsets)[col("range")] + col("first_token")
    return encoded.withColumn("first_token", first_token), partition_offsets[-1]


def _encode(
    vocabulary: Vocabulary,
    end_token: int,
    token_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition, yielding each text's token ids and partition-local offset."""
    encoder, batch_offset = None, 0
    for batch in rebatch_by_bytes(batches):
        encoder = encoder or Encoder(vocabulary)
        ids, offsets = encoder.ids(batch["text"])
        ids = np.insert(ids.astype(token_type), offsets[1:], end_token)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "first_token": batch_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "tokens": to_binary_array(ids, offsets * ids.itemsize),
            }
        )
        batch_offset += int(offsets[-1])


def _split_at_sequence_boundaries(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and assign each fragment its sequence's slot."""
    seq_len = layout.sequence_tokens
    permutation = FeistelPermutation(layout.sequences, layout.key)
    for batch in batches:
        data, offsets = flatten_text_bytes(batch["tokens"])
        doc_starts = batch["first_token"].to_numpy()
        n_tokens = batch["n_tokens"].to_numpy()
        row_idx, fragment_idx = expand_run_lengths(
            (doc_starts + n_tokens - 1) // seq_len - doc_starts // seq_len + 1
        )
        sequence_no = doc_starts[row_idx] // seq_len + fragment_idx
        fragment_starts = np.maximum(doc_starts[row_idx], sequence_no * seq_len)
        split_offsets = (
            offsets[row_idx]
            + (fragment_starts - doc_starts[row_idx]) * layout.token_bytes
        )
        yield pa.record_batch(
            {
                "slot": permutation.forward(sequence_no),
                "first_token": fragment_starts,
                "doc_id": batch["doc_id"].take(row_idx),
                "tokens": to_binary_array(data, np.append(split_offsets, len(data))),
            }
        )


def _write_shard(
    layout: ShardLayout, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one shard's sorted fragments to its file and yield its index rows.

    The shard is written to a temporary file and renamed once complete. Every attempt writes the
    same bytes, so failed or repeated tasks are safe.
    """
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    if (first := next(fragments, None)) is None:
        return
    fs, folder = _storage(uri)
    shard = first["slot"] // layout.shard_sequences
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    padding = np.full(
        layout.sequence_tokens, layout.end_token, layout.token_type
    ).tobytes()
    sequences = itertools.groupby(
        itertools.chain([first], fragments), lambda part: part["slot"]
    )
    index_rows = []
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for slot, (*parts,) in sequences:
            tokens = b"".join(part["tokens"] for part in parts)
            sequence = tokens + padding[len(tokens) :]
            file.write(sequence)
            position = (slot, shard, len(index_rows) * layout.stride)
            sequence_no = parts[0]["first_token"] // layout.sequence_tokens
            counts = (len(tokens) // layout.token_bytes, len(parts))
            doc_id_range = (parts[0]["doc_id"], parts[-1]["doc_id"])
            index_rows.append(
                (*position, sequence_no, *counts, *doc_id_range, zlib.crc32(sequence))
            )
    fs.move(temp_path, _shard_path(folder, shard))
    columns = [pa.array(column, pa.int64()) for column in zip(*index_rows, strict=True)]
    yield pa.record_batch(columns, list(_INDEX_COLUMNS))
