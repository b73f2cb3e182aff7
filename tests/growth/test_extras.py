"""Scalability tests for the breakdown of extras by type."""

from scorebook.plans.facts import add_bowling_extras_breakdown
from tests.building import collect_sorted_rows
from tests.growth.plans import get_delivery_scan_operators


def test_extras_breakdown_does_not_sort_deliveries(one_match, written):
    assert collect_sorted_rows(
        add_bowling_extras_breakdown(one_match).rows, "player_id", "all_extras"
    ) == [(2, 0)]
    assert "Sort" not in get_delivery_scan_operators(written)
