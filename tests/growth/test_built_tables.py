"""Scalability tests for building the fact tables and player marts."""

from scorebook.plans.model import build_player_marts
from scorebook.queries.identity import precheck_built_tables
from tests.building import collect_sorted_rows
from tests.growth.plans import get_broadcast_columns, get_delivery_scan_operators


def test_builds_facts_and_marts_without_sorting_deliveries(one_match, written):
    assert collect_sorted_rows(
        build_player_marts(one_match).rows, "player_id", "runs", "runs_conceded"
    ) == [(1, 9, 0), (2, 0, 9)]
    assert "Sort" not in get_delivery_scan_operators(written)


def test_fact_build_does_not_broadcast_player_links_or_innings(
    spark, one_match, written
):
    result = precheck_built_tables(spark, one_match.received.places).filter(
        "startswith(table_name, 'fact_')"
    )
    assert collect_sorted_rows(result, "table_name", "players", "runs") == [
        ("fact_batting", 1, 9),
        ("fact_bowling", 1, None),
    ]
    assert not get_broadcast_columns(written) & {"batter", "bowler", "innings_no"}
