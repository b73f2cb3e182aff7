"""Scalability tests for per-match batting stats."""

from scorebook.queries.players import player_match_batting
from tests.building import deliveries, collect_sorted_rows
from tests.growth.plans import get_delivery_scan_operators


def test_uses_min_batting_team_of_deliveries_faced_without_sorting(
    spark, one_match, workspace
):
    deliveries_faced = (
        {"batting_team": team, "runs_batter": 2} for team in ("Reds", "Blues", None)
    )
    run_out = {
        "batting_team": "Ambers",
        "batter": "Cy",
        "player_out": "Ada",
        "wicket": 1,
        "wicket_type": "run out",
    }
    result = player_match_batting(
        spark,
        workspace(ball_by_ball=deliveries(*deliveries_faced, run_out)).received.places,
    )
    assert collect_sorted_rows(
        result, "batting_team", "runs", "balls_faced", "dismissals"
    ) == [("Blues", 6, 3, 1)]
    assert "Sort" not in get_delivery_scan_operators([result])
