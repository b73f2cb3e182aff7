"""Test that sharding produces exact shard sizes, preserves every row, and shuffles uniformly."""

import math
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from scorebook.llm import queries, sharding
from scorebook.llm.sharding import (
    CommunicationMatrix,
    ShardLayout,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from scorebook.session import materialize
from tests.building import read_table, collect_sorted_rows
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    get_executed_plan,
)


def passes_chi_square_test(observed: Counter, probabilities: dict) -> bool:
    """Return whether Pearson's chi-square statistic is within four standard deviations of its mean."""
    num_draws = observed.total()
    dof = len(probabilities) - 1
    statistic = sum(
        (observed[outcome] - num_draws * p) ** 2 / (num_draws * p)
        for outcome, p in probabilities.items()
    )
    return observed.keys() <= probabilities.keys() and abs(
        statistic - dof
    ) < 4 * math.sqrt(2 * dof)


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 5, 2])
    probabilities = {
        (a, 0, b, 4 - a - b): math.comb(3, a)
        * math.comb(5, b)
        * math.comb(2, 4 - a - b)
        / math.comb(10, 4)
        for a in range(4)
        for b in range(max(2 - a, 0), 5 - a)
    }
    assert passes_chi_square_test(
        Counter(tuple(draw_hypergeometric(counts, 4, rng)) for _ in range(10_000)),
        probabilities,
    )


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    source_sizes = np.array([10**11] * 9 + [0, 1, 10**11 + 7])
    target_sizes = ShardLayout(
        int(source_sizes.sum()), shards=40, block_rows=10**9
    ).block_sizes()
    matrix = np.array(
        [
            CommunicationMatrix(source_sizes, target_sizes, 1).line(source)
            for source in range(len(source_sizes))
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )
    assert matrix[0, target_sizes == 10**9].std() == pytest.approx(
        math.sqrt(10**9 * 0.1 * 0.9), rel=0.1
    )


def test_row_assignments_are_uniformly_distributed():
    matrices = (
        CommunicationMatrix(np.array([2, 1, 2]), np.array([1, 2, 2]), seed)
        for seed in range(3000)
    )
    assignment_counts = Counter(
        tuple(np.concatenate([matrix.destinations(source) for source in range(3)]))
        for matrix in matrices
    )
    assert len(assignment_counts) == 30 and passes_chi_square_test(
        assignment_counts, dict.fromkeys(assignment_counts, 1 / 30)
    )


def test_materialized_input_shuffles_uniformly_in_one_exchange_regardless_of_partitioning(
    spark, configure, monkeypatch
):
    num_rows = 2 * sharding.PARTITION_ROWS + 4465
    source_df = materialize(spark.range(num_rows, numPartitions=2))
    monkeypatch.setattr(sharding, "materialize", None)
    shuffle = partial(
        shuffle_into_shards, source_df, 3, is_stored=True, block_rows=5000
    )
    sharded_df = shuffle()
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "id")
    assert [row[:2] for row in assignments] == expected_shard_positions(num_rows, 3)

    shuffled_ids = np.array([row[2] for row in assignments])
    decile_counts = Counter(
        zip(shuffled_ids * 10 // num_rows, np.arange(num_rows) * 10 // num_rows)
    )
    assert passes_chi_square_test(decile_counts, dict.fromkeys(decile_counts, 1 / 100))
    assert (np.diff(shuffled_ids) > 0).mean() == pytest.approx(0.5, abs=0.005)

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "777",
        }
    )
    assert collect_sorted_rows(shuffle(), "shard", "slot", "id") == assignments
    assert collect_sorted_rows(shuffle(seed=-1), "shard", "slot", "id") != assignments


def test_filtered_or_duplicated_rows_fill_every_slot(spark):
    source_df = materialize(spark.range(60, numPartitions=1))
    # Has the same row count as the file and includes its last row, but contains each odd ID twice.
    duplicated_df = source_df.filter("id % 2 = 1").join(
        spark.range(2).selectExpr("1 AS odd"), source_df["id"] % 2 == 1
    )
    for df in (source_df.filter("id % 3 = 0"), duplicated_df):
        sharded_df = shuffle_into_shards(df, 7, is_stored=True)
        assert collect_sorted_rows(
            sharded_df, "shard", "slot"
        ) == expected_shard_positions(df.count(), 7)
        assert collect_sorted_rows(sharded_df, "id") == collect_sorted_rows(df, "id")


def test_edge_case_rows_round_trip_through_shard_files_in_order(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, TextGenerator(1).prose(400_000), *["copy"] * 30]
    )
    colliding_columns = (
        f"'own' AS {name}"
        for name in ("shard", "slot", "row", "block", "place", "_metadata", "`a.b`")
    )
    documents_df = documents_df.union(documents_df).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text", *colliding_columns
    )
    written_df = write_shards(
        shuffle_into_shards(documents_df, 4, block_rows=8), str(tmp_path / "shards")
    )
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        documents_df.drop("shard", "slot")
    )
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files] == [
            [*range(8)],
            [*range(8, 16)],
            [*range(16, 21)],
        ]


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, size):
    written_df = write_shards(
        shuffle_into_shards(spark.range(size), 5), str(tmp_path / "shards")
    )
    assert collect_sorted_rows(written_df, "shard", "slot") == expected_shard_positions(
        size, 5
    )
    with pytest.raises(ValueError, match="at least one shard"):
        shuffle_into_shards(spark.range(size), 0)


def test_sharded_corpus_matches_source_documents(spark, data_folder):
    sharded_df = queries.sharded_documents(spark, str(data_folder / "sf0.01"))
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table(data_folder / "sf0.01", "documents")
    }
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        len(texts), 40
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
