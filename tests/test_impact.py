"""Tests for phase scoring and win probability added in run chases, using hand-computed expected values."""

import pytest

from scorebook.learning.win_probability import wins_added
from scorebook.operators.phases import compute_phase_scoring
from scorebook.queries.players import win_probability_added
from tests.building import deliveries, collect_sorted_rows


def test_phase_boundaries_depend_on_match_format(frame):
    overs = (5, 6, 9, 10, 15, 16, 39, 40)
    delivery_rows = deliveries(
        *(
            {"match_id": match_id, "over_no": over, "runs_batter": 1}
            for match_id in (1, 2, 3, 4)
            for over in overs
        ),
        {
            "over_no": 0,
            "batting_team": " Reds",
            "runs_extras": 2,
            "extras_type": "wides",
            "wicket": 1,
        },
        {"over_no": None, "runs_extras": 1, "extras_type": "noballs"},
        {"batting_team": " ", "runs_batter": 6},
        {"innings_no": 3, "runs_batter": 6},
    )
    matches = [
        {"match_id": n, "format": match_format}
        for n, match_format in enumerate(("T20", "ODI", "Test"), start=1)
    ]
    assert collect_sorted_rows(
        compute_phase_scoring(
            frame("ball_by_ball", delivery_rows), frame("dim_match", matches)
        )
    ) == [
        ("Reds", "ODI", "closing", 1, 1, 1, 1, 0, 6.0),
        ("Reds", "ODI", "middle", 1, 4, 4, 4, 0, 6.0),
        ("Reds", "ODI", "opening", 1, 3, 3, 3, 0, 6.0),
        ("Reds", "T20", "closing", 1, 3, 3, 3, 0, 6.0),
        ("Reds", "T20", "middle", 1, 4, 4, 4, 0, 6.0),
        ("Reds", "T20", "opening", 1, 2, 1, 3, 1, 18.0),
        ("Reds", "T20", "unknown", 1, 1, 0, 1, 0, None),
    ]


def test_win_probability_change_credits_batter_and_debits_bowler_in_playing_order(
    spark, frame
):
    # The second ball of the chase is loaded last, and the fourth has a null batter.
    balls = [
        {"ball": 1},
        {"ball": 3, "batter": "Cy"},
        {"ball": 4, "batter": None},
        {"ball": 2},
    ]
    deliveries_df = frame(
        "ball_by_ball", deliveries(*({"innings_no": 2, **ball} for ball in balls))
    )
    probabilities_df = spark.createDataFrame(
        [(1, 0.5), (2, 0.4), (3, 0.45), (4, 0.7)],
        "delivery_seq long, probability double",
    )
    links_df = spark.createDataFrame(
        [(1, "Ada", 1), (1, "Bo", 2), (1, "Cy", 3)],
        ["match_id", "fact_name", "player_id"],
    )
    assert collect_sorted_rows(
        wins_added(probabilities_df, deliveries_df, links_df)
    ) == [
        (1, "batting", 1, 2, 0.2),
        (2, "bowling", 1, 4, 0.05),
        (3, "batting", 1, 1, -0.3),
    ]


def test_wins_added_is_approximately_zero_sum_on_sample_data(spark, data_folder):
    impacts = [
        row.wins_added
        for row in win_probability_added(spark, str(data_folder / "sf0.01")).collect()
    ]
    # Batting and bowling totals would cancel exactly, except that a few names have no player ID.
    assert max(impacts) > 0.2 and sum(impacts) == pytest.approx(
        0, abs=0.05 * sum(map(abs, impacts))
    )
