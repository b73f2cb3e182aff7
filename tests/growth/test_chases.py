"""Scalability tests for ball-by-ball chase states."""

from scorebook.learning.win_probability import build_chase_states
from tests.building import deliveries, collect_sorted_rows
from tests.growth.plans import get_scan_operator_paths


def test_sorts_only_chase_deliveries_and_only_after_shuffle(
    one_match, workspace, written, as_if_large
):
    chase_ball = {"innings_no": 2, "batting_team": "Blues", "runs_batter": 1}
    ws = workspace(
        ball_by_ball=deliveries(
            {"runs_batter": 4}, chase_ball, chase_ball, {**chase_ball, "ball": 2}
        )
    )
    result = build_chase_states(
        *ws.inputs.read_all("ball_by_ball", "dim_match", "match_reports")
    )
    assert collect_sorted_rows(result, "delivery_seq", "runs_needed", "balls_left") == [
        (2, 4, 119),
        (3, 3, 118),
    ]
    (sort_path,) = (
        path
        for path in get_scan_operator_paths([*written, result], "over_no")
        if "Sort" in path
    )
    assert [operator for operator in sort_path if operator in ("Exchange", "Sort")] == [
        "Exchange",
        "Sort",
    ]
