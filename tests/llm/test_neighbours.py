"""Tests for the 1-bit quantized index, compared against exact nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lendmart.llm import queries
from lendmart.llm.neighbours import QuantizedIndex, Quantizer
from tests.support import collect_tuples


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def compute_recall(result_df, vectors: dict, query_ids, k) -> float:
    """Return recall@k against exact search, asserting that the returned scores and ranks are exact."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    rows, hits = sorted(collect_tuples(result_df)), 0
    assert [row[:2] for row in rows] == [
        (query, rank + 1) for query in sorted(query_ids) for rank in range(k)
    ]
    for start in range(0, len(rows), k):
        query, _, neighbours, scores = zip(*rows[start : start + k])
        exact_scores = dict(
            zip(ids, (matrix * np.array(vectors[query[0]], np.float64)).sum(axis=1))
        )
        del exact_scores[query[0]]
        assert scores == pytest.approx(
            [exact_scores[neighbour] for neighbour in neighbours], rel=1e-12
        )
        ranked_ids = sorted(
            exact_scores, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        assert list(neighbours) == [
            vec_id for vec_id in ranked_ids if vec_id in neighbours
        ]
        hits += len({*neighbours} & {*ranked_ids[:k]})
    return hits / len(rows)


def test_recall_on_sample(spark, large_folder):
    vectors = dict(
        collect_tuples(
            spark.read.parquet(f"{large_folder}/embeddings.parquet").select(
                "vec_id", "embedding"
            )
        )
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, large_folder), vectors, query_ids, 20
        )
        > 0.97
    )


@pytest.mark.parametrize("dimensions", [3, 100])
def test_recall_across_blocks_with_varying_norms_and_duplicates(spark, dimensions):
    rng = np.random.default_rng(1)
    matrix = (
        (rng.normal(size=(1500, dimensions)) + 2) * rng.lognormal(0, 0.3, (1500, 1))
    ).astype(np.float32)
    matrix[::3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = make_vectors_df(spark, list(vectors.items()))
    result_df = QuantizedIndex.build(df).search(
        df.where("vec_id % 5 = 0"), 10, block_rows=200
    )
    assert compute_recall(result_df, vectors, range(0, 1500, 5), 10) > 0.97


def test_estimates_respect_error_bound_and_prune_most_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 64))
    query = rng.normal(size=64)
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=0)
    codes, scale, error = quantizer.encode(vectors)
    exact_scores = vectors @ query
    estimates = quantizer.estimate(query, codes, scale)
    upper_bounds = estimates + 2 * error * np.linalg.norm(query)
    assert (
        codes.nbytes == 8 * len(vectors)
        and abs((estimates - exact_scores).mean()) < 0.2
    )
    assert (exact_scores <= upper_bounds).mean() > 0.96 and (
        upper_bounds >= np.sort(exact_scores)[-20]
    ).mean() < 0.15


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (3, [2, 0]),
        (2, [2, 0]),
        (2, [2, 0]),
        (4, [-1, 5]),
        (4, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    df = make_vectors_df(
        spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    )
    df = df.selectExpr("*", "'x' AS score", "'x' AS code", "'x' AS down")
    result_df = QuantizedIndex.build(df).search(
        df.where("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, None)]], ids=["empty", "alone", "unusable"]
)
def test_search_returns_no_rows_without_candidates(spark, rows):
    df = make_vectors_df(spark, rows)
    assert collect_tuples(QuantizedIndex.build(df).search(df, 5)) == []
