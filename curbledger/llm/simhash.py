"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pivot distance tables.

A pivot table stores the Hamming distance from each fingerprint to a fixed set of pivots. By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower
bound on the distance between them. Pairs are pruned by that bound and the rest are verified.

Each table must fit in one task, so distinct fingerprints are first partitioned into overlapping
cells. Two fingerprints that differ in at most d bits match on at least one of any d + 1 disjoint
bit bands, and therefore share a cell. Oversized cells are split again on the bits that still vary
within them, so no matching pair is missed.
"""

import math
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    shiftleft,
    struct,
)

from curbledger.llm.batches import (
    Words,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from curbledger.llm.corpus import (
    MAX_DOC_ID,
    DOC_KEY,
    nest_with_doc_key,
    text_or_empty,
    unnest_with_results,
)
from curbledger.operators.components import (
    connected_components,
    compute_min_component_labels,
)
from curbledger.operators.joins import lookup_join
from curbledger.operators.ranking import first_per_key
from curbledger.storage.scratch import materialize

SHINGLE_SEED = 42
NUM_PIVOTS = 32
MAX_CELL_ROWS = 4096

BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
BYTE_POPCOUNTS = BYTE_BITS.sum(axis=1, dtype=np.uint8)


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    doc_indices = lengths_to_parent_indices(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + widths[doc_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return BYTE_POPCOUNTS[(left ^ right)[..., None].view(np.uint8)].sum(
        axis=-1, dtype=np.int8
    )


def filter_pairs_by_pivots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the index pairs (2 x n) whose pivot distances all differ by at most ``max_distance``.

    Builds a bitset of in-range fingerprints for each pivot and distance. Intersecting a
    fingerprint's bitsets gives its candidates, so pruned pairs are never materialized.
    """
    pivots = np.frombuffer(np.random.default_rng(0).bytes(8 * NUM_PIVOTS), np.int64)
    pivot_table = _hamming_distance(pivots[:, None], fingerprints)
    distances = np.arange(65, dtype=np.int8)[:, None]
    bitsets = (
        np.packbits(abs(row - distances) <= max_distance, axis=1)[row]
        for row in pivot_table
    )
    candidate_bits = reduce(np.bitwise_and, bitsets)
    rows, byte_indices = np.nonzero(candidate_bits)
    match_indices, bit_indices = np.nonzero(
        np.unpackbits(candidate_bits[rows, byte_indices][:, None], axis=1)
    )
    pairs = np.stack(
        [rows[match_indices], 8 * byte_indices[match_indices] + bit_indices]
    )
    return pairs[:, pairs[0] < pairs[1]]


def _find_cell_edges(max_distance: int, cell: pa.Table) -> pa.Table:
    """Return a cell's verified matches as one edge per non-root fingerprint, preserving connectivity."""
    fingerprints = np.sort(cell["fingerprint"].to_numpy())
    pairs = filter_pairs_by_pivots(fingerprints, max_distance)
    verified_pairs = pairs[:, _hamming_distance(*fingerprints[pairs]) <= max_distance]
    roots = fingerprints[
        compute_min_component_labels(len(fingerprints), verified_pairs)
    ]
    return pa.table({"a": roots, "b": fingerprints}).filter(roots != fingerprints)


def _band_masks(num_bands: int) -> str:
    """Build the SQL expression that splits the set bits of ``varying`` into disjoint band masks."""
    bit_positions = "filter(sequence(0, 63), place -> bit_get(varying, place) = 1)"
    band_positions = f"filter({bit_positions}, (place, n) -> n % {num_bands} = band)"
    mask = (
        f"aggregate({band_positions}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    return f"transform(sequence(0, {num_bands - 1}), band -> {mask}) AS masks"


def _split_cells_by_band(assignments: DataFrame) -> DataFrame:
    banded_df = assignments.select(
        "cell", "fingerprint", explode("masks").alias("mask")
    )
    return banded_df.selectExpr(
        "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
    )


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Partition distinct fingerprints into ``(cell, fingerprint)`` rows, at most ``cell_rows`` per cell."""
    num_bands = max_distance + 1
    if not 1 < 2**num_bands <= cell_rows:
        raise ValueError(
            f"cells of {cell_rows} cannot serve a distance of {max_distance} bits"
        )
    band_bits = min(
        math.ceil(math.log2(2 + 4 * fingerprints.count() / cell_rows)), 64 // num_bands
    )
    masks = [
        shiftleft(lit(2**band_bits - 1).cast("long"), band * band_bits)
        for band in range(num_bands)
    ]
    assignments = _split_cells_by_band(
        fingerprints.withColumns({"cell": lit(0), "masks": array(*masks)})
    )
    completed_dfs = []
    while True:
        oversized_cells = materialize(
            assignments.groupBy("cell")
            .agg(
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
                expr("count(*) AS members"),
            )
            .filter(col("members") > cell_rows)
            .selectExpr("cell", _band_masks(num_bands))
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, assignments)
        completed_dfs.append(
            lookup_join(assignments, oversized_cells, ["cell"], "anti")
        )
        assignments = materialize(
            _split_cells_by_band(
                lookup_join(assignments, oversized_cells, ["cell"], "inner")
            )
        )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's ``DOC_KEY`` and ``fingerprint``, with its group's minimum key as ``leader``."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = [
            _simhash(texts[text_slice], shingle_words)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(chunks))

    doc_fingerprints = materialize(
        nest_with_doc_key(docs).select(
            *DOC_KEY, simhash(text_or_empty("row.text")).alias("fingerprint")
        )
    )
    unique_fingerprints = materialize(
        first_per_key(doc_fingerprints, ["fingerprint"], DOC_KEY)
    )
    edges = (
        partition_into_cells(
            unique_fingerprints.select("fingerprint"), max_distance, cell_rows
        )
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _find_cell_edges(max_distance, cell), "a long, b long"
        )
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled_df = unique_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    canonical_keys = labelled_df.groupBy("component").agg(
        F.min(struct(*DOC_KEY)).alias("leader")
    )
    canonical_lookup = lookup_join(labelled_df, canonical_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(doc_fingerprints, canonical_lookup, ["fingerprint"])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for every row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing. A text shorter than ``shingle_words`` forms a single shingle.
    A null text, or one with no words, has fingerprint zero and is matched like any other.
    ``component_id`` is the minimum id in the connected component whose edges join fingerprints
    within Hamming distance ``max_distance``, or null if all its ids are null. Other columns are
    ignored. See ``corpus`` for the handling of duplicate rows and empty tables.
    """
    return _cluster_fingerprints(docs, shingle_words, max_distance, cell_rows).select(
        nullif("id", lit(MAX_DOC_ID)).alias("doc_id"),
        "fingerprint",
        nullif("leader.id", lit(MAX_DOC_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per group from ``find_near_duplicate_groups``."""
    groups = _cluster_fingerprints(docs, shingle_words, max_distance, MAX_CELL_ROWS)
    canonical_keys = (
        groups.filter(struct(*DOC_KEY) == col("leader")).select(*DOC_KEY).distinct()
    )
    unique_docs = first_per_key(nest_with_doc_key(docs), DOC_KEY, ["hash(string(row))"])
    return unnest_with_results(unique_docs.join(canonical_keys, list(DOC_KEY), "semi"))
