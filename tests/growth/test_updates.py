"""Query plan tests for merging match documents into the stored tables and marts."""

from scorebook.plans.marts import update_marts_incrementally
from tests.building import collect_sorted_rows
from tests.growth.plans import get_scan_operator_paths


def test_first_update_shuffles_deliveries_once_and_never_shuffles_documents(
    one_match, written, as_if_large
):
    changes = update_marts_incrementally(one_match).rows.filter(
        "mart = 'player_summary' AND key_1 = '1'"
    )
    assert collect_sorted_rows(changes, "action", "runs", "runs_change") == [
        ("update", 6, -3)
    ]
    # The stored and incoming deliveries are each shuffled once, into their target partitions.
    assert (
        sum(
            path.count("Exchange")
            for path in get_scan_operator_paths(written, "over_no")
        )
        == 2
    )
    parsed_dfs = [
        df for df in written if "innings" in df.columns and "info" in df.columns
    ]
    assert "Exchange" not in get_scan_operator_paths(parsed_dfs, "body")[0]
