"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched
independently. Within a block, each dimension has a candidate list sorted by descending magnitude, so
one list serves both positive and negative weights. Only each block's top rows are shuffled for the
final ranking.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import enumerate_groups
from scorebook.operators.ordering import top_n_per_group
from scorebook.session import materialize, side_by_side

BLOCK_ROWS = 8192
# Number of queries whose bounds are held in memory at once; each needs a few values per candidate in the block.
QUERY_BATCH_SIZE = 128
# Scan depths, as fractions of the list length, at which the score bounds are updated.
SCAN_DEPTH_FRACTIONS = (0, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)


def quantize(vector_col: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is not finite."""
    return F.transform(
        vector_col,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates (all, if fewer).

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken
    by the smaller id. ``skip_own`` excludes the candidate with the same id as the query. Rows with a
    null id, vector or component are dropped, and duplicate ids keep only their smallest vector.
    Shorter vectors are zero-padded. A top score that overflows 64 bits raises an error. If either
    input is empty, the result is empty.
    """
    spark = queries.sparkSession
    block_k = k + skip_own

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = {"query_id": [], "vec_id": [], "score": []}
        if query_table.num_rows and candidate_table.num_rows:
            candidate_table = candidate_table.sort_by("vec_id")
            query_ids = query_table["vec_id"].to_numpy()
            vec_ids = candidate_table["vec_id"].to_numpy()
            for query_index, top_indices, scores in top_k_in_block(
                *_to_matrices(query_table["vector"], candidate_table["vector"]), block_k
            ):
                is_eligible = (vec_ids[top_indices] != query_ids[query_index]) | (
                    not skip_own
                )
                results["query_id"] += [query_ids[query_index]] * is_eligible.sum()
                results["vec_id"] += vec_ids[top_indices[is_eligible]].tolist()
                results["score"] += scores[is_eligible].tolist()
        return pa.table(
            {name: np.array(values, np.int64) for name, values in results.items()}
        )

    (queries_df, num_query_blocks), (candidates_df, num_candidate_blocks) = (
        side_by_side(
            spark,
            lambda: _assign_blocks(queries, block_rows),
            lambda: _assign_blocks(candidates, block_rows),
        )
    )
    tiles = _group_by_tile(
        queries_df, "block", _explode_block_ids(num_candidate_blocks)
    ).cogroup(
        _group_by_tile(candidates_df, _explode_block_ids(num_query_blocks), "block")
    )
    matches_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    return top_n_per_group(
        matches_df, ["query_id"], ["score DESC", "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")


def top_k_in_block(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's index, the indices of its top ``k`` vectors and their scores. Ties go to the lower index."""
    score_bound = (
        np.abs(queries, dtype=float).sum(axis=1).max()
        * np.abs(vectors, dtype=float).max()
    )
    if score_bound >= 2.0**62:
        queries = queries.astype(object)
        vectors = vectors.astype(object)
    # Floating-point matrix multiplication is much faster, and is exact as long as the sums fit in the mantissa.
    exact_dtype = (
        np.float32
        if score_bound < 2.0**24
        else np.float64 if score_bound < 2.0**53 else vectors.dtype
    )
    sorted_indices = np.argsort(-np.abs(vectors), axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_indices, axis=0).astype(
        exact_dtype
    )
    for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
        weights = queries[batch_start : batch_start + QUERY_BATCH_SIZE]
        for query_index, candidate_indices, _ in aggregate_lists(
            weights.astype(exact_dtype), sorted_indices, sorted_values, k
        ):
            scores = vectors[candidate_indices] @ weights[query_index]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            yield batch_start + query_index, candidate_indices[top_indices], scores[
                top_indices
            ]


def aggregate_lists(
    weights: np.ndarray, sorted_indices: np.ndarray, sorted_values: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield each query's index, its top ``k`` candidates including ties, and the scan depth at which it stopped.

    ``sorted_indices`` and ``sorted_values`` hold one list per column and are only read sequentially.
    An unread value is no larger in magnitude than the next entry of its list, which gives each score
    a lower and an upper bound. A query stops once no candidate outside its top ``k`` has an upper
    bound that reaches the k-th largest lower bound.
    """
    num_candidates = len(sorted_indices)
    k = min(k, len(sorted_indices))
    seen_values = np.zeros_like(sorted_values)
    unseen_mask = np.ones_like(sorted_values)
    active_queries = np.arange(len(weights))
    active_candidates = np.arange(num_candidates)
    for start, depth in pairwise(
        sorted(
            {math.ceil(fraction * num_candidates) for fraction in SCAN_DEPTH_FRACTIONS}
        )
    ):
        np.put_along_axis(
            seen_values, sorted_indices[start:depth], sorted_values[start:depth], axis=0
        )
        np.put_along_axis(unseen_mask, sorted_indices[start:depth], 0, axis=0)
        frontier = np.abs(sorted_values[depth]) if depth < num_candidates else 0
        partial_scores = weights[active_queries] @ seen_values[active_candidates].T
        slack = (np.abs(weights[active_queries]) * frontier) @ unseen_mask[
            active_candidates
        ].T
        lower_bounds = partial_scores - slack
        upper_bounds = partial_scores + slack
        qualifies = upper_bounds >= np.partition(lower_bounds, -k, axis=1)[:, [-k]]
        is_done = (qualifies.sum(axis=1) == k) | (depth == num_candidates)
        for query_index, top_k_mask in zip(active_queries[is_done], qualifies[is_done]):
            yield query_index, active_candidates[top_k_mask], depth
        active_queries = active_queries[~is_done]
        active_candidates = active_candidates[qualifies[~is_done].any(axis=0)]
        if not len(active_queries):
            return


def _assign_blocks(df: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    valid_df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated_df = materialize(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(math.ceil(deduplicated_df.count() / block_rows), 1)
    return (
        deduplicated_df.selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block"
        ),
        num_blocks,
    )


def _explode_block_ids(num_blocks: int) -> str:
    return f"explode(sequence(0, {num_blocks - 1}))"


def _group_by_tile(df: DataFrame, query_block_expr: str, candidate_block_expr: str):
    key_exprs = (
        f"{query_block_expr} AS query_block",
        f"{candidate_block_expr} AS candidate_block",
    )
    return df.selectExpr(*key_exprs, "vec_id", "vector").groupBy(
        "query_block", "candidate_block"
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a zero-padded matrix, dropping dimensions that cannot affect the inner product."""
    lengths_by_column = [pc.list_value_length(column).to_numpy() for column in columns]
    num_dims = max(min(lengths.max() for lengths in lengths_by_column), 1)
    matrices = [np.zeros((len(column), num_dims), np.int64) for column in columns]
    for matrix, column, lengths in zip(matrices, columns, lengths_by_column):
        rows, dims = enumerate_groups(lengths)
        matrix[rows[dims < num_dims], dims[dims < num_dims]] = pc.list_flatten(
            column
        ).to_numpy()[dims < num_dims]
    return matrices
