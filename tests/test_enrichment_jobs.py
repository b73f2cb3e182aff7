"""Tests for quality checks, versioning and auditing of player dimension updates."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from scorebook.errors import CheckFailed
from scorebook.operators import enrichment
from scorebook.plans import enrichment as jobs
from tests.building import deliveries, collect_sorted_rows

PLAYERS = [
    {
        "player_id": 1,
        "short_name": "Ada",
        "role": "Bowler",
        "date_of_birth": "1990-01-01",
        "key_profile": "11.0",
    },
    {
        "player_id": 2,
        "short_name": " Bo",
        "role": "nan",
        "date_of_birth": "Not Available",
        "key_profile": "12",
    },
]
PREVIEW = [
    {
        "player_id": n,
        "role_new": "Wicketkeeper Batter",
        "date_of_birth_new": "1991-02-03",
        "metadata_source": "almanac",
    }
    for n in (1, 2, 3)
]
SPELLINGS = [{"kind": "bowling_style", "term": "leg break", "target": "Legbreak"}]

FAULTS = {
    "loses a player": lambda players: players.filter("player_id = 1"),
    "repeats a player": lambda players: players.union(players),
    "touches another column": lambda players: players.withColumn(
        "country", F.lit("Norland")
    ),
    "overwrites a known value": lambda players: players.withColumn(
        "role", F.lit("Batter")
    ),
}


def inject_fault(monkeypatch, operator_name: str, fault) -> None:
    original_operator = getattr(enrichment, operator_name)

    def faulty_operator(*tables):
        result = original_operator(*tables)
        return replace(result, players=fault(result.players))

    monkeypatch.setattr(enrichment, operator_name, faulty_operator)


def test_fills_accumulate_in_store_and_rerun_is_idempotent(workspace):
    space = workspace(dim_player=PLAYERS, enrichment_preview=PREVIEW)
    fills_df = jobs.apply_profile_enrichment(space).reports["fills"]()
    assert collect_sorted_rows(fills_df.filter("fills > 0")) == [("role", 1, 2, 0, 1.0)]
    birth_date_result = jobs.apply_birth_date_enrichment(
        space, expected_players=2, expected_fills=1
    )
    assert dict(collect_sorted_rows(birth_date_result.reports["statuses"]())) == {
        enrichment.DATES_CONFLICT: 1,
        enrichment.DATE_FILLED: 1,
    }
    assert collect_sorted_rows(
        jobs.apply_profile_enrichment(space).rows, "fields_filled"
    ) == [(0,), (0,)]
    assert collect_sorted_rows(
        space.store.read("dim_player"), "role", "date_of_birth"
    ) == [
        ("Bowler", "1990-01-01"),
        ("Wicketkeeper Batter", "1991-02-03"),
    ]


@pytest.mark.parametrize("fault", FAULTS)
def test_enrichment_that_fails_quality_checks_is_not_published(
    workspace, monkeypatch, fault
):
    space = workspace(dim_player=PLAYERS, enrichment_preview=PREVIEW)
    inject_fault(monkeypatch, "fill_profile", FAULTS[fault])
    with pytest.raises(CheckFailed, match="profile pass"):
        jobs.apply_profile_enrichment(space)
    assert space.store.latest("dim_player") is None


def test_enrichment_with_unexpected_fill_count_is_not_published(workspace):
    space = workspace(dim_player=PLAYERS, enrichment_preview=PREVIEW)
    with pytest.raises(CheckFailed, match="unexpected number of filled dates"):
        jobs.apply_birth_date_enrichment(space, expected_fills=2)
    assert space.store.latest("dim_player") is None


def test_preview_with_duplicate_player_ids_is_rejected(workspace):
    with pytest.raises(
        CheckFailed, match="repeated keys in enrichment_preview: 3 found"
    ):
        jobs.apply_country_career_enrichment(
            workspace(dim_player=PLAYERS, enrichment_preview=PREVIEW * 2)
        )


@pytest.mark.parametrize("feed", [None, "verified", "fallback"])
def test_bowling_style_is_finalized_from_available_feed(workspace, feed):
    response = {
        "source_order": 1,
        "feed": feed,
        "player_id": 1,
        "http_status": "200",
        "returned_id": "11",
    }
    feeds = (
        {
            "style_feeds": [
                {
                    **response,
                    "styles": "Bowling: LEG  break",
                    "bowling_style": "leg break",
                }
            ]
        }
        if feed
        else {}
    )
    space = workspace(dim_player=PLAYERS[:1], name_lookups=SPELLINGS, **feeds)
    expected = (1, "Legbreak", feed) if feed else (1, "Not Available", "none")
    assert collect_sorted_rows(jobs.finalize_bowling_style(space).rows) == [expected]
    assert collect_sorted_rows(space.store.read("bowling_style_audit"), "source") == [
        (feed or "final_sentinel",)
    ]
    assert [
        version.rows.first().bowling_style
        for version in space.store.history("dim_player")
    ] == [expected[1], None]


def test_completed_run_is_rerun_only_if_dimension_changed(workspace, frame):
    space = workspace(
        enrichment_preview=PREVIEW, name_lookups=SPELLINGS, ball_by_ball=deliveries({})
    )
    for step in ("country_career", "profile", "birth_date", "role", "bowling_style"):
        space.store.write(
            "dim_player", frame("dim_player", PLAYERS), run="nightly", step=step
        )
    assert not jobs.enrich_dimension_in_passes(space, run_id="nightly").reports

    jobs.build_player_dimension(space)
    enriched_df = jobs.enrich_dimension_in_passes(space, run_id="nightly").rows
    assert collect_sorted_rows(
        enriched_df.filter("short_name = 'Cy'"), "bowling_style"
    ) == [("Not Available",)]


def test_new_players_are_inserted_once_with_stable_ids(workspace):
    space = workspace(
        dim_player=PLAYERS, ball_by_ball=deliveries({"player_out": "Zed\xa0"})
    )
    assert collect_sorted_rows(
        jobs.build_player_dimension(space).reports["new_players"]()
    ) == [(3, "Cy"), (4, "Zed")]

    space = workspace(ball_by_ball=deliveries({"batter": "Abe"}))
    assert collect_sorted_rows(
        jobs.build_player_dimension(space).reports["new_players"]()
    ) == [(5, "Abe")]
    roles = collect_sorted_rows(space.store.read("dim_player"), "player_id", "role")
    assert roles == [(1, "Bowler"), (2, "nan"), (3, None), (4, None), (5, None)]


def test_player_ids_start_at_one_for_empty_dimension(workspace):
    result = jobs.build_player_dimension(
        workspace(dim_player=[], ball_by_ball=deliveries({}))
    )
    assert collect_sorted_rows(result.rows) == [
        (1, "Ada", True),
        (2, "Bo", True),
        (3, "Cy", True),
    ]


@pytest.fixture
def with_profiles(workspace):
    profile = {
        "provider": "almanac",
        "key_profile": "12.0",
        "role": "Batter",
        "date_of_birth": "1991-02-03",
    }
    return workspace(
        dim_player=[
            {**player, "career_end": date(1999, 1, 1), "batting_style": ""}
            for player in PLAYERS
        ],
        provider_profiles=[
            {**profile, "source_order": 1, "full_name": "Superseded"},
            {**profile, "source_order": 2},
        ],
        ball_by_ball=deliveries({}),
        dim_match=[{"match_id": 1, "match_date": date(2020, 1, 1)}],
    )


def test_enrichment_passes_accept_generated_metadata_preview(with_profiles):
    with_profiles.backed_up(jobs.PLAYER_DIMENSION_TABLE)
    jobs.build_metadata_preview(with_profiles)
    jobs.apply_profile_enrichment(with_profiles, preview="metadata_preview")
    jobs.apply_birth_date_enrichment(with_profiles, preview="metadata_preview")
    assert collect_sorted_rows(
        jobs.trace_dimension_changes(with_profiles).rows,
        "player_id",
        "old_value",
        "new_value",
    ) == [
        (1, "", None),
        (2, "", None),
        (2, "Not Available", "1991-02-03"),
        (2, "nan", "Batter"),
    ]


def test_provider_profile_enrichment_is_idempotent(with_profiles):
    for expected_fills in (1, 0):
        result = jobs.enrich_from_provider_profiles(with_profiles)
        stored_df = with_profiles.store.read(jobs.PLAYER_DIMENSION_TABLE)
        assert collect_sorted_rows(
            stored_df, "player_id", "full_name", "role", "date_of_birth", "career_end"
        ) == [
            (1, None, "Bowler", "1990-01-01", date(2020, 1, 1)),
            (2, None, "Batter", "1991-02-03", None),
        ]
        assert collect_sorted_rows(result.rows, "player_id", "fields_filled") == [
            (1, 0),
            (2, expected_fills),
        ]
        assert (
            dict(
                collect_sorted_rows(result.reports["fills"](), "column_name", "fills")
            )["role"]
            == expected_fills
        )


def test_provider_profile_enrichment_is_atomic_when_one_pass_fails(
    with_profiles, monkeypatch
):
    inject_fault(monkeypatch, "fill_birth_dates", FAULTS["touches another column"])
    with pytest.raises(CheckFailed):
        jobs.enrich_from_provider_profiles(with_profiles)
    assert collect_sorted_rows(
        with_profiles.store.read(jobs.PLAYER_DIMENSION_TABLE)
    ) == collect_sorted_rows(with_profiles.received.read(jobs.PLAYER_DIMENSION_TABLE))
    assert with_profiles.store.latest("profile_audit") is None
