"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is assigned to one bucket per table, and each query probes the most promising buckets
of every table. Vectors and queries are shuffled by bucket, and the candidates are reranked by
exact score. The bucket count scales with the corpus size, and the table count is tuned on a sample
of queries to reach the target recall against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
    xxhash64,
)

from curbledger.llm.batches import lengths_to_parent_indices, concat_ranges
from curbledger.llm.cross_polytope import CrossPolytopeIndex
from curbledger.operators.joins import lookup_join
from curbledger.storage.scratch import materialize

BUCKET_ROWS = 256
MIN_HASH_BITS = 7
FEWEST_PROBES, MOST_PROBES = 4, 128
MAX_HASH_TABLES = 16

# Skewed buckets are salted into tiles of about this many vectors by this many queries.
TILE_ROWS = 1024

PAIRS_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


def _top_n_per_key(df: DataFrame, key: str, order_by: list, n: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = _top_n_per_key(distinct_pairs, "query_id", [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _unit_vectors(
    table: pa.Table, dimension: int, column: str = "embedding"
) -> np.ndarray:
    vectors = table[column].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    matrix[
        lengths_to_parent_indices(lengths),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = vectors.flatten()
    matrix /= abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for start in range(0, len(batch), TILE_ROWS):
            yield pa.table(batch[start : start + TILE_ROWS])


def _rerank(
    queries: pa.Table, candidates: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return the top ``k`` candidates for each query.

    The matrix product is only used to build a shortlist, because its rounding error depends on the
    tile shape. Final scores are summed per pair, so identical vectors tie exactly across tiles.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_matrix = _unit_vectors(queries, dimension)
    candidate_matrix = _unit_vectors(candidates, dimension)
    not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(not_self, query_matrix @ candidate_matrix.T, -np.inf)
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, [-k]] - 1e-12
        if len(vec_ids) > k
        else -np.inf
    )
    query_idx, candidate_idx = np.nonzero(not_self & (approx_scores >= threshold))
    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(query_matrix.T, candidate_matrix.T):
        scores += query_values[query_idx] * candidate_values[candidate_idx]
    order = np.lexsort([vec_ids[candidate_idx], -scores, query_idx])
    top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[candidate_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _assign_buckets(
    vectors: DataFrame, index: CrossPolytopeIndex, num_probes: int
) -> DataFrame:
    """Return one row per vector and ``bucket``, for its ``num_probes`` nearest buckets per table."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            normalized = _unit_vectors(tile, index.dimension)
            buckets = np.hstack(
                [index.buckets(normalized, t, num_probes) for t in range(index.tables)]
            )
            yield from tile.append_column(
                "buckets", pa.array(list(buckets))
            ).to_batches()

    schema = f"{vectors.schema.toDDL()}, buckets array<long>"
    bucketed = materialize(vectors.mapInArrow(add_buckets, schema))
    return bucketed.select("vec_id", "embedding", explode("buckets").alias("bucket"))


def _search(
    corpus: DataFrame, queries: DataFrame, index: CrossPolytopeIndex, k: int
) -> DataFrame:
    sides = {
        "row": _assign_buckets(corpus, index, 1),
        "query": _assign_buckets(queries, index, index.probes),
    }
    row_salt_counts, query_salt_counts = (
        side.groupBy("bucket").agg(ceil(count("*") / TILE_ROWS).alias(f"{name}_lanes"))
        for name, side in sides.items()
    )
    salt_counts = materialize(row_salt_counts.join(query_salt_counts, "bucket"))

    def group_by_tile(this_side: str, other_side: str):
        salted = lookup_join(
            sides[this_side], salt_counts, ["bucket"], "inner"
        ).selectExpr(
            "vec_id",
            "embedding",
            "bucket",
            f"pmod(xxhash64(vec_id, embedding), {this_side}_lanes) AS {this_side}_lane",
            f"explode(sequence(0L, {other_side}_lanes - 1)) AS {other_side}_lane",
        )
        return salted.groupBy("bucket", "row_lane", "query_lane")

    def rerank(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _rerank(tile_queries, candidates, index.dimension, k)

    tiles = group_by_tile("query", "row").cogroup(group_by_tile("row", "query"))
    return _top_k_neighbours(tiles.applyInArrow(rerank, PAIRS_SCHEMA), k)


def _find_exact_neighbours(
    corpus: DataFrame, sample: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Pair each sampled query vector with its exact neighbours, found in one brute-force scan."""
    spark = corpus.sparkSession

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            yield from _rerank(sample, tile, dimension, k).to_batches()

    queries = spark.createDataFrame(sample).toDF("query_id", "query")
    nearest = _top_k_neighbours(corpus.mapInArrow(score_batches, PAIRS_SCHEMA), k).join(
        broadcast(queries), "query_id"
    )
    pairs = corpus.join(broadcast(nearest), "vec_id").dropDuplicates(
        ["query_id", "vec_id"]
    )
    return pairs.select("query", "embedding").toArrow()


def _tune_index(
    index: CrossPolytopeIndex, pairs: pa.Table, recall: float
) -> CrossPolytopeIndex:
    """Return the index with the fewest probes, then tables, that reaches ``recall`` on ``pairs``."""
    if not len(pairs):
        return index
    queries, targets = (
        _unit_vectors(pairs, index.dimension, name) for name in pairs.column_names
    )
    while True:
        hits = np.zeros(len(pairs), dtype=bool)
        for table in range(MAX_HASH_TABLES):
            probed_buckets = index.buckets(queries[~hits], table, index.probes)
            hits[~hits] = (
                probed_buckets == index.buckets(targets[~hits], table, 1)
            ).any(axis=1)
            if hits.mean() >= recall:
                return replace(index, tables=table + 1)
        if index.probes < MOST_PROBES:
            index = replace(index, probes=2 * index.probes)
        else:
            index = replace(index, bits=index.bits - 1)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    tuning_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` approximate neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is cosine
    similarity in double precision, with ties broken by the smaller id. A query never matches its
    own id, and returns fewer than ``k`` rows only if there are no more candidates. Rows are dropped
    if the id is null, or if the vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate rows count once, an id with multiple vectors uses its best score, and shorter
    vectors are zero-padded.

    Every vector is indexed. Only ``tuning_queries`` queries and their neighbours are collected to
    the driver.
    """
    # Among identical vectors, only those with the smallest ids can appear in any query's top k.
    candidates = _top_n_per_key(
        _filter_valid_vectors(vectors).distinct(), "embedding", ["vec_id"], k + 1
    )
    corpus = materialize(candidates.drop("rank"))
    valid_queries = materialize(_filter_valid_vectors(queries).distinct())
    dimension = (
        corpus.union(valid_queries).agg(F.max(size("embedding"))).first()[0] or 1
    )
    bits = max(round(math.log2(1 + corpus.count() / BUCKET_ROWS)), MIN_HASH_BITS)
    sample = (
        valid_queries.orderBy(xxhash64(lit(seed), "vec_id"))
        .limit(tuning_queries)
        .toArrow()
    )
    base_index = CrossPolytopeIndex(
        dimension, bits, tables=1, probes=FEWEST_PROBES, seed=seed
    )
    index = _tune_index(
        base_index, _find_exact_neighbours(corpus, sample, dimension, k), recall
    )
    neighbours = materialize(_search(corpus, valid_queries, index, k))
    complete_query_ids = neighbours.filter(col("rank") == k).select("query_id")
    incomplete_queries = valid_queries.join(
        complete_query_ids.toDF("vec_id"), "vec_id", "anti"
    )
    if incomplete_queries.isEmpty():
        return neighbours
    # Queries with too few matches fall back to a full scan by probing both buckets of a 1-bit table.
    fallback_neighbours = _search(
        corpus, incomplete_queries, replace(base_index, bits=1), k
    )
    return neighbours.join(complete_query_ids, "query_id", "semi").unionByName(
        fallback_neighbours
    )
