"""Scalability tests for per-match bowling stats."""

from scorebook.queries.players import player_match_bowling_with_extras
from tests.building import deliveries, collect_sorted_rows
from tests.growth.plans import get_broadcast_columns, get_delivery_scan_operators


def test_uses_min_opponent_team_without_sorting_deliveries(
    spark, one_match, workspace, written
):
    wide = {"extras_type": "wides", "runs_extras": 1}
    ws = workspace(
        ball_by_ball=deliveries(
            *({**wide, "batting_team": team} for team in ("Reds", "Blues", None))
        )
    )
    result = player_match_bowling_with_extras(spark, ws.received.places)
    assert collect_sorted_rows(result, "opponent_team", "wides_conceded") == [
        ("Blues", 3)
    ]
    assert "Sort" not in get_delivery_scan_operators(written)


def test_does_not_broadcast_player_links_or_extras_breakdown(spark, one_match, written):
    result = player_match_bowling_with_extras(spark, one_match.received.places)
    assert collect_sorted_rows(result, "player_id", "runs_conceded", "all_extras") == [
        (2, 9, 0)
    ]
    assert not get_broadcast_columns(written) & {"bowler", "player_id", "all_extras"}
