"""Tests for recomputing the innings totals of a micro-batch."""

from scorebook.streaming import aggregates, jobs
from tests.building import deliveries, collect_sorted_rows
from tests.growth.plans import get_delivery_scan_operators


def test_stored_deliveries_are_aggregated_without_sort_or_shuffle(
    one_match, written, as_if_large
):
    assert collect_sorted_rows(
        jobs.stream_innings_scoreboard(one_match).rows,
        "deliveries",
        "runs",
        "last_ball",
    ) == [(2, 5, 2)]
    assert not {"Sort", "Exchange"} & get_delivery_scan_operators(
        [df for df in written if "last_ball" in df.columns]
    )


def test_last_ball_handles_negative_and_extreme_integers(frame):
    positions = [
        (1, -3, -(2**31)),
        (1, -4, 2**31 - 1),
        (2, 2**31 - 1, 2**31 - 1),
        (2, 2**31 - 1, -1),
    ]
    rows = deliveries(
        *(
            {"innings_no": innings, "over_no": over, "ball": ball}
            for innings, over, ball in positions
        )
    )
    scoreboard = aggregates.build_scoreboard(
        aggregates.extract_ball_scores(frame("ball_by_ball", rows))
    )
    assert (
        collect_sorted_rows(scoreboard, "innings_no", "last_over", "last_ball")
        == positions[::2]
    )
