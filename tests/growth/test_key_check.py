"""Scalability tests for the delivery log's key uniqueness check."""

from scorebook.operators.checks import repeated_keys
from scorebook.operators.repeats import find_duplicate_candidates
from tests.building import collect_sorted_rows


def test_finds_duplicate_keys_in_small_candidate_set(spark):
    duplicates = spark.createDataFrame(
        [(-1,), (64,), (None,), (None,), (2**63 - 1,), (2**63 - 1,)], "id long"
    )
    candidates = find_duplicate_candidates(
        spark.range(-5000, 5000).union(duplicates), "id"
    )
    assert collect_sorted_rows(repeated_keys(candidates, ["id"])) == [
        (None, 2),
        (-1, 2),
        (64, 2),
        (2**63 - 1, 2),
    ]
    assert candidates.count() < 200
