"""Write a corpus as packed token id matrices that a trainer can load directly.

Pieces are distributed evenly across shards, and each shard is packed with best-fit decreasing, so
a document is split only if it exceeds the sequence length (Ding et al., "Fewer truncations improve
language modeling", 2024). The output is Parquet, written and committed by Spark. Each row is one
matrix, and its three binary columns are complete ``.npy`` files:

- ``input_ids``: sequences x length, in the narrowest unsigned dtype that fits the vocabulary.
- ``position_ids``: the same shape, restarting from 0 at every segment.
- ``cu_seqlens``: the cumulative segment lengths over the flattened matrix, as expected by
  variable-length attention. The padding at the end of a sequence is a separate segment.

``pieces`` maps each non-padding segment to its source document and its offset in that document.
"""

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, octet_length, spark_partition_id

from curbledger.llm.batches import lengths_to_offsets, concat_ranges
from curbledger.llm.corpus import text_or_empty
from curbledger.llm.tokens import ID, PIECES_SCHEMA, Vocabulary, tokenize_into_pieces

SHARD_TEXT_BYTES = 2**24
SEQUENCES_PER_MATRIX = 64

MATRICES_SCHEMA = (
    "shard int, matrix int, input_ids binary, position_ids binary, cu_seqlens binary, "
    "pieces array<struct<segment: long, doc_id: long, start: long, doc_tokens: long>>"
)
PACKED_PIECES_SCHEMA = (
    f"{PIECES_SCHEMA}, shard int, matrix int, sequence long, offset long"
)


class FreeSpaceTree:
    """Segment tree that indexes sequences by free space for best-fit lookups.

    Leaf ``n`` holds ``n`` if some sequence has exactly that much free space, and 0 otherwise. Each
    internal node holds the maximum of its children, so the leftmost leaf that is large enough is
    the best fit.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, free_space: int) -> None:
        """Insert a sequence with the given free space."""
        self.sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and free space, or None if none fits."""
        if self.tree[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.tree[2 * node] < length)
        free_space = node - self.leaves
        sequence_id = self.sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        value = free_space if self.sequences[free_space] else 0
        while node and self.tree[node] != value:
            self.tree[node] = value
            node, value = node // 2, max(value, self.tree[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items of length 1 to ``capacity`` and return the item indices of each sequence."""
    tree, sequences = FreeSpaceTree(capacity), []
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        sequence_id, free_space = tree.take(lengths[index]) or (
            len(sequences),
            capacity,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(index)
        tree.add(sequence_id, free_space - lengths[index])
    return sequences


def _to_npy(values: np.ndarray) -> list[bytes]:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return [buffer.getvalue()]


def from_npy(content: bytes) -> np.ndarray:
    """Deserialize the array stored in one of the binary columns."""
    return np.load(io.BytesIO(content))


def _build_matrix_row(
    shard: pa.Table, sequences: list[list[int]], padding: np.ndarray
) -> dict:
    """Build the columns of one matrix row. ``padding`` is a full sequence of pad tokens."""
    segments, segment_indices = [], []
    for piece_indices in sequences:
        piece_ids = [
            np.frombuffer(shard["ids"][index].as_buffer(), ID)
            for index in piece_indices
        ]
        segment_indices.extend(range(len(segments), len(segments) + len(piece_ids)))
        trailing_padding = padding[sum(map(len, piece_ids)) :]
        segments.extend(
            [*piece_ids, trailing_padding] if len(trailing_padding) else piece_ids
        )
    lengths = np.array([len(segment) for segment in segments])
    input_ids = np.concatenate(segments).astype(padding.dtype)
    position_ids = concat_ranges(np.zeros_like(lengths), lengths).astype(
        np.min_scalar_type(len(padding))
    )
    piece_metadata = shard.select(["doc_id", "start", "doc_tokens"]).take(
        np.concatenate(sequences)
    )
    pieces = piece_metadata.add_column(
        0, "segment", pa.array(segment_indices)
    ).to_struct_array()
    return {
        "input_ids": _to_npy(input_ids.reshape(len(sequences), -1)),
        "position_ids": _to_npy(position_ids.reshape(len(sequences), -1)),
        "cu_seqlens": _to_npy(lengths_to_offsets(lengths).astype(np.int32)),
        "pieces": pa.ListArray.from_arrays([0, len(pieces)], pieces.combine_chunks()),
    }


def write_token_matrices(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = 4096,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize and pack all rows, then write the matrices to a new directory.

    The EOS token doubles as the pad token. Every token of every row is written exactly once; see
    ``tokenize_into_pieces`` for the handling of nulls, duplicate rows and extra columns. Pieces of
    equal length are packed in ``doc_id`` order. Empty input produces a directory with no matrices.
    Each task holds the token ids for about ``shard_text_bytes`` of text.
    """
    max_token_id = max(*vocabulary.load().get_vocab().values(), vocabulary.end_id)
    padding = np.full(
        sequence_length, vocabulary.end_id, np.min_scalar_type(max_token_id)
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        shard = pa.Table.from_batches(batches)
        sequences = best_fit_decreasing(shard["length"].to_pylist(), sequence_length)
        for matrix_index, start in enumerate(
            range(0, len(sequences), SEQUENCES_PER_MATRIX)
        ):
            key_columns = {
                "shard": batches[0]["shard"][:1],
                "matrix": pa.array([matrix_index], pa.int32()),
            }
            matrix_sequences = sequences[start : start + SEQUENCES_PER_MATRIX]
            yield pa.record_batch(
                key_columns | _build_matrix_row(shard, matrix_sequences, padding)
            )

    # The per-row memory overhead in a task is roughly equivalent to 64 bytes of text.
    estimated_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty("text")) + 64)).first()[0] or 0
    )
    (
        tokenize_into_pieces(docs, vocabulary, sequence_length)
        .repartition(estimated_bytes // shard_text_bytes + 1)
        .sortWithinPartitions("doc_id", "start", crc32("ids"))
        .withColumn("shard", spark_partition_id())
        .mapInArrow(pack_shard, MATRICES_SCHEMA)
        .write.option("parquet.page.size.row.check.min", 1)
        .parquet(path, compression="zstd")
    )


def _iter_matrix_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        matrix = from_npy(row["input_ids"].as_py())
        cu_seqlens = from_npy(row["cu_seqlens"].as_py())
        pieces, ids = row["pieces"].values, matrix.ravel().astype(ID)
        segment_indices = pieces.field("segment").to_numpy()
        starts, stops = (
            cu_seqlens[segment_indices].astype(np.int64),
            cu_seqlens[segment_indices + 1],
        )
        yield pa.record_batch(
            {
                "doc_id": pieces.field("doc_id"),
                "start": pieces.field("start"),
                "length": stops - starts,
                "ids": [
                    ids[start:stop].tobytes() for start, stop in zip(starts, stops)
                ],
                "doc_tokens": pieces.field("doc_tokens"),
                "shard": pa.repeat(row["shard"], len(pieces)),
                "matrix": pa.repeat(row["matrix"], len(pieces)),
                "sequence": starts // matrix.shape[1],
                "offset": starts % matrix.shape[1],
            }
        )


def read_token_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read matrices back as ``tokenize_into_pieces`` rows plus shard, matrix, sequence and offset."""
    matrices = spark.read.schema(MATRICES_SCHEMA).parquet(path).drop("position_ids")
    return matrices.mapInArrow(_iter_matrix_pieces, PACKED_PIECES_SCHEMA)
