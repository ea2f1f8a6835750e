"""Pack document pieces into training sequences using one global plan for the corpus.

Spark builds a fixed-size histogram of piece lengths. The histogram defines a cutting-stock problem
whose solution gives the number of sequences to fill with each pattern of lengths. Spark then ranks
the pieces by length, and each piece's rank alone determines its sequence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from curbledger.llm.batches import lengths_to_offsets
from curbledger.llm.corpus import unnest_with_results
from curbledger.llm.cutting_stock import solve_cutting_stock
from curbledger.operators.ranking import with_global_row_number
from curbledger.storage.scratch import materialize

# Lengths are rounded up into this many classes for planning. With 4,096-token sequences, this adds
# an average of 3.5 padding tokens per piece.
LENGTH_CLASSES = 512


def _build_pattern_slots(spark: SparkSession, demand: np.ndarray) -> DataFrame:
    """Return the piece rank range and first sequence id for each pattern and size class in it."""
    next_rank = (lengths_to_offsets(demand) + 1).tolist()
    next_sequence = 0
    rows = []
    for pattern, num_sequences in solve_cutting_stock(demand):
        for size_idx in np.flatnonzero(pattern).tolist():
            first_rank = next_rank[size_idx]
            per_sequence = int(pattern[size_idx])
            next_rank[size_idx] += per_sequence * num_sequences
            rows.append(
                (
                    size_idx + 1,
                    first_rank,
                    next_rank[size_idx],
                    per_sequence,
                    next_sequence,
                )
            )
        next_sequence += num_sequences
    column_names = ["size", "first_rank", "stop_rank", "per_sequence", "first_sequence"]
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))


def pack_by_patterns(
    pieces: DataFrame,
    sequence_length: int,
    length_classes: int = LENGTH_CLASSES,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``tokenize_into_pieces`` output, keeping padding low.

    Sequence ids start at 0, and each sequence's pieces are contiguous from offset 0. Only
    ``doc_id``, ``start`` and ``length`` are read; other columns, such as the token ids, are shuffled
    once at the end and overwritten if a result column has the same name. Pieces within a length
    class are ranked by a seeded hash, so results are deterministic. Null ids and duplicate rows are
    packed like any other row, and empty input produces no sequences. Raises ``ValueError`` if a
    length is null or outside 1 to ``sequence_length``.
    """
    num_classes = min(length_classes, sequence_length)
    length = col("length").cast("long")
    size_class = when(
        length.between(1, sequence_length), ceil(length * num_classes / sequence_length)
    )
    indexed_pieces = materialize(
        pieces.select(
            monotonically_increasing_id().alias("piece"),
            length.alias("length"),
            size_class.alias("size"),
            xxhash64(lit(seed), "doc_id", "start", "length").alias("draw"),
            struct("*").alias("row"),
        )
    )
    histogram = dict(indexed_pieces.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {sequence_length}"
        )
    demand = np.array(
        [histogram.get(size_idx + 1, 0) for size_idx in range(num_classes)]
    )
    # Safe to broadcast: the plan's size depends on the number of classes, not the number of pieces.
    slots = broadcast(_build_pattern_slots(pieces.sparkSession, demand))
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("position"))
    assignments = (
        with_global_row_number(indexed_pieces.drop("row"), ["size", "draw", "piece"])
        .join(slots, "size")
        .filter("position >= first_rank AND position < stop_rank")
        .selectExpr(
            "*",
            "first_sequence + (position - first_rank) div per_sequence AS sequence_id",
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("piece", "sequence_id", "offset")
    )
    packed = indexed_pieces.select("piece", "row").join(assignments, "piece")
    return unnest_with_results(
        packed, sequence_id=col("sequence_id"), offset=col("offset")
    )
