"""Query plan tests for quarantining invalid deliveries."""

from scorebook.plans.quality import validate_deliveries
from tests.building import collect_sorted_rows
from tests.growth.plans import get_scan_operator_paths


def test_delivery_log_is_validated_without_shuffle(one_match, written, as_if_large):
    assert collect_sorted_rows(validate_deliveries(one_match).rows) == [
        (3, "repeated", 1)
    ]
    verdicts = collect_sorted_rows(
        one_match.store.read("checked_deliveries"), "delivery_seq", "verdict"
    )
    assert verdicts == [(1, "accepted"), (2, "accepted"), (3, "quarantined")]
    # In each plan, the first scan reads the delivery log; the second reads the small set of duplicate candidates.
    log_scan_paths = [
        get_scan_operator_paths([df], "over_no")[0]
        for df in written
        if "reasons" in df.columns
    ]
    assert log_scan_paths and not any(
        {"Exchange", "Sort"} & set(path) for path in log_scan_paths
    )
