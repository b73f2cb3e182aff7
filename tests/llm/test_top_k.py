"""Tests for top-k inner product search against brute-force scoring of all pairs."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from scorebook.llm import queries, top_k
from tests.building import collect_sorted_rows
from tests.llm.prose import make_corpus_table, get_executed_plan


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize("largest", [1, 100, 10**6, 10**8, 10**12])
@pytest.mark.parametrize("size", [1, 4, 300])
def test_top_k_in_block_matches_brute_force(largest, size):
    rng = np.random.default_rng(size)
    query_vectors, candidates = (
        rng.integers(-largest, largest + 1, (num_rows, 6)) for num_rows in (140, size)
    )
    candidates[: size // 3], query_vectors[0] = candidates[-1], 0
    results = top_k.top_k_in_block(query_vectors, candidates, 5)
    actual = sorted(
        (query, indices.tolist(), scores.tolist()) for query, indices, scores in results
    )
    products = query_vectors.astype(object) @ candidates.T.astype(object)
    top_indices = [
        sorted(range(size), key=lambda row: (-scores[row], row))[:5]
        for scores in products
    ]
    assert actual == [
        (query, rows, list(products[query, rows]))
        for query, rows in enumerate(top_indices)
    ]


def test_aggregate_lists_stops_early_when_no_unseen_candidate_can_qualify():
    candidates = np.random.default_rng(1).integers(-5, 6, (800, 4))
    candidates[[7, 70, 700]] = [500, -500, 500, -500]
    sorted_indices = np.argsort(-np.abs(candidates), axis=0)
    sorted_lists = sorted_indices, np.take_along_axis(
        candidates, sorted_indices, axis=0
    )
    ((_, top_indices, depth),) = top_k.aggregate_lists(
        np.array([[1, -2, 3, 0]]), *sorted_lists, k=3
    )
    assert top_indices.tolist() == [7, 70, 700] and depth == 100


def test_int64_overflow_raises_only_for_returned_scores(spark):
    vectors_df = vectors(spark, [(0, [2**40]), (1, [3])])
    assert (
        collect_sorted_rows(top_k.top_k_inner_products(vectors_df, vectors_df), "score")
        == [(3 * 2**40,)] * 2
    )
    with pytest.raises(PythonException, match="OverflowError"):
        top_k.top_k_inner_products(vectors_df, vectors_df, skip_own=False).collect()


def test_blockwise_search_matches_brute_force_without_join(spark):
    matrix = np.random.default_rng(2).integers(-2, 3, (90, 3))
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    result_df = top_k.top_k_inner_products(
        vectors_df.filter("vec_id < 40"), vectors_df, 4, block_rows=16
    )
    expected = [
        (query, rank, neighbour, -neg_score)
        for query, scores in enumerate((matrix @ matrix.T)[:40].tolist())
        for rank, (neg_score, neighbour) in enumerate(
            sorted((-s, n) for n, s in enumerate(scores) if n != query)[:4], 1
        )
    ]
    assert collect_sorted_rows(result_df) == expected
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_handles_nulls_duplicates_mismatched_dimensions_and_empty_input(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (0, [9]),
        (1, [3]),
        (2, []),
        (3, [1, 1, 7]),
        (4, None),
        (5, [None]),
        (None, [9]),
    ]
    vectors_df = vectors(spark, rows).selectExpr("*", "'x' AS score", "'y' AS block")
    result_df = top_k.top_k_inner_products(
        vectors_df.filter("vec_id IN (0, 4, 5)"), vectors_df, skip_own=False
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 0, 5),
        (0, 2, 1, 3),
        (0, 3, 3, 3),
        (0, 4, 2, 0),
    ]
    assert top_k.top_k_inner_products(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_k.top_k_inner_products(vectors_df.limit(0), vectors_df).collect() == []


def test_nearest_embeddings_matches_reference_sql(spark, data_folder, tmp_path):
    edge_cases = [
        (0, [0.5, -0.0001]),
        (-100, [-1.0, 0.3]),
        (100, [math.nan, 1]),
        (1, [math.inf, 1]),
    ]
    edge_cases += [(2, [None, 1]), (3, None)]
    pq.write_table(
        make_corpus_table("embeddings", [*edge_cases, (4, [1, 1]), (5, [1, 1])]),
        tmp_path / "embeddings.parquet",
    )
    for folder in (tmp_path, data_folder / "sf0.1"):
        with duckdb.connect() as connection:
            connection.read_parquet(str(folder / "embeddings.parquet")).create_view(
                "embeddings"
            )
            expected = sorted(connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall())
        assert (
            expected
            and collect_sorted_rows(queries.nearest_embeddings(spark, str(folder)))
            == expected
        )
