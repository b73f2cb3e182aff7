"""Scalability tests for diffing match documents against the delivery log."""

from scorebook.operators import repeats
from scorebook.plans import merging
from tests.building import deliveries, collect_sorted_rows
from tests.growth.plans import get_delivery_scan_operators


def test_preview_does_not_broadcast_deliveries(one_match, written):
    changes = merging.preview_match_corrections(one_match).rows.filter(
        "column_name IN ('ball', 'runs_batter')"
    )
    assert collect_sorted_rows(changes, "delivery_seq", "change", "new_value") == [
        (2, "altered", "2"),
        (3, "ball_lost", None),
    ]
    assert "BroadcastExchange" not in get_delivery_scan_operators(written)


def test_bloom_filter_has_bounded_size_and_no_false_negatives(frame, monkeypatch):
    monkeypatch.setattr(repeats, "SIEVE_WORDS", 2)
    edge_cases = (
        {"over_no": 0, "ball": 1},
        {"over_no": 70, "ball": None},
        *[{"over_no": None, "ball": 64}] * 2,
    )
    deliveries_df = frame("ball_by_ball", deliveries(*[{}] * 120, *edge_cases))
    candidate_seqs, unique_seqs = (
        [seq for (seq,) in collect_sorted_rows(df, "delivery_seq")]
        for df in repeats.split_duplicate_candidates(deliveries_df)
    )
    assert {1, 121, 122, 123, 124} <= set(candidate_seqs) and sorted(
        candidate_seqs + unique_seqs
    ) == list(range(1, 125))
    assert (
        len(unique_seqs) > 90
        and repeats.build_bloom_filter(deliveries_df, ["delivery_seq"]).count() == 2
    )
