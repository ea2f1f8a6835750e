"""Tests for cross-polytope LSH and the recall and exact scores of nearest neighbour search."""

import numpy as np
from pyspark.sql.functions import lit

from curbledger.llm.cross_polytope import CrossPolytopeIndex, hadamard_transform
from curbledger.llm.neighbours import TILE_ROWS, find_nearest_neighbours


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.withColumns(
        dict.fromkeys(["bucket", "rank", "score", "query_id"], lit("extra"))
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    np.testing.assert_allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / 8**0.5
    )


def test_rotation_preserves_angles_and_first_probe_is_primary_bucket():
    vectors = np.random.default_rng(0).normal(size=(50, 12))
    index = CrossPolytopeIndex(dimension=12, bits=7, tables=3, probes=128)
    rotated = index.rotate(vectors, table=2, part=0)
    np.testing.assert_allclose(rotated @ rotated.T, vectors @ vectors.T, atol=1e-12)
    probed_buckets = index.buckets(vectors, 2, index.probes)
    assert (probed_buckets[:, :1] == index.buckets(vectors, 2, 1)).all()
    assert (np.sort(probed_buckets) == np.arange(256, 384)).all()


def test_recall_is_high_and_scores_are_exact_with_skewed_bucket(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 24))
    matrix[: TILE_ROWS + 300] = matrix[0] + 0.01 * matrix[: TILE_ROWS + 300]
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), tuning_queries=80
    )
    rows = neighbours_df.orderBy("query_id", "rank").collect()
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 3 * np.eye(len(normalized))
    expected_pairs = {
        (q, v) for q in range(0, 4000, 10) for v in np.argsort(-cosines[q])[:5].tolist()
    }
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * 400
    assert len(
        {(row.query_id, row.vec_id) for row in rows} & expected_pairs
    ) >= 0.92 * len(expected_pairs)
    assert all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-12 for row in rows
    )
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]) if b.rank > 1)


def test_breaks_ties_by_smallest_id_among_duplicate_vectors(spark):
    vectors_df = make_vectors_df(spark, [(n, [0.3, 0.7, -0.1]) for n in range(300)])
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (2, 250)")
    )
    ids = [row.vec_id for row in neighbours_df.orderBy("query_id", "rank").collect()]
    assert ids == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [0.0, 0.0, 1e-30]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_vectors_df(spark, rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, -1.0),
    ]
