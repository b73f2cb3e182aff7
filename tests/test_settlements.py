"""Tests for namesake resolution in facts and careers, using hand-computed cases and a Python reference."""

from collections import defaultdict
from random import Random

import pytest

from scorebook.errors import CheckFailed
from scorebook.operators.settlements import MIN_SUPPORT, resolve_slots
from scorebook.plans.settlements import (
    SETTLED_CAREERS_TABLE,
    SETTLED_FACTS,
    SETTLEMENTS_TABLE,
    settle_namesakes,
)
from scorebook.plans.workspace import Workspace
from scorebook.queries.definitions import load_query_sql
from tests.building import deliveries, collect_sorted_rows
from tests.comparison import create_duckdb_connection
from tests.test_namesakes import reference_proposals


def reference_settlements(
    proposals: list[tuple], rulings: list[tuple], match_players: set[tuple]
) -> list[tuple]:
    sorted_rulings = sorted(
        rulings, key=lambda ruling: (ruling[0], ruling[-1] is not None, ruling[-1])
    )
    latest_rulings = {tuple(slot): player for _, *slot, player in sorted_rulings}
    candidates = {
        row[:3]: latest_rulings.get(
            row[:3], row[6] if row[5] == "proposed" and row[7] >= MIN_SUPPORT else None
        )
        for row in proposals
    }
    rows = []
    for slot, player in candidates.items():
        competing_slots = [
            other
            for other in candidates
            if (other[0], candidates[other]) == (slot[0], player)
        ]
        priority_slots = [
            other for other in competing_slots if other in latest_rulings
        ] or competing_slots
        if player is None:
            rows.append((*slot, "rejected" if slot in latest_rulings else "open", None))
        elif (slot[0], player) not in match_players:
            rows.append((*slot, "not_listed", None))
        elif {team for _, team, _ in priority_slots} != {slot[1]}:
            rows.append((*slot, "conflict", None))
        else:
            rows.append(
                (*slot, "ruled" if slot in latest_rulings else "accepted", player)
            )
    return sorted(rows)


def test_resolve_slots_matches_python_reference(spark):
    rng = Random(3)
    slots = [
        (match, team, name)
        for match in range(60)
        for team in ("Reds", "Blues")
        for name in ("Al", "Al (2)")
    ]
    proposals = [
        (
            *slot,
            "Al",
            3,
            *rng.choice(
                [
                    ("tied", None, None),
                    *(("proposed", rng.randrange(3), n) for n in (1, 2, 3)),
                ]
            ),
        )
        for slot in slots
    ]
    rulings = [
        (rng.randrange(3), *rng.choice(slots), rng.choice([None, 0, 1, 2, 9]))
        for _ in range(120)
    ]
    rulings += [rulings[0], (0, 999, "Reds", "Al", 1), (0, None, None, None, 1)]
    match_players = {(match, player) for match in range(60) for player in range(3)}
    slot_schema = "match_id long, team string, name string"
    proposal_schema = "fact_name string, candidates long, status string, proposed_player_id long, support long"
    resolved_df = resolve_slots(
        spark.createDataFrame(proposals, f"{slot_schema}, {proposal_schema}"),
        spark.createDataFrame(
            rulings, f"source_order long, {slot_schema}, player_id long"
        ),
        spark.createDataFrame(
            sorted(match_players), "match_id long, player_id long"
        ).selectExpr("*", "'Al' AS fact_name"),
    )
    expected = reference_settlements(proposals, rulings, match_players)
    assert (
        collect_sorted_rows(resolved_df) == expected
        and len({row[3] for row in expected}) == 6
    )


def test_career_changes_match_row_by_row_reassignment(spark, any_folder, tmp_path):
    with create_duckdb_connection(any_folder) as connection:
        columns = (
            "match_id, team, name, player_id, coalesce(runs, 0), coalesce(wickets, 0)"
        )
        fact_rows = connection.sql(
            f"SELECT {columns} FROM ({load_query_sql('team_lines')})"
        ).fetchall()
        match_players = connection.sql(
            f"""SELECT match_id, short_name, coalesce(canonical_id, final_player_id) FROM match_people
                LEFT JOIN ({load_query_sql("decided_ids")}) USING (person_uuid) WHERE final_player_id IS NOT NULL"""
        ).fetchall()
    proposals = reference_proposals(
        {row[:3] for row in fact_rows if row[1] is not None}, set(match_players)
    )
    outcomes = reference_settlements(
        proposals, [], {(match, player) for match, _, player in match_players}
    )
    player_by_slot = {row[:3]: row[4] for row in outcomes if row[4] is not None}
    resolved_teams = {
        (match, player): team for (match, team, _), player in player_by_slot.items()
    }

    before = defaultdict(list)
    after = defaultdict(list)
    for match, team, name, player, runs, wickets in fact_rows:
        is_team_consistent = (
            team is None or resolved_teams.get((match, player), team) == team
        )
        resolved_player = player_by_slot.get(
            (match, team, name), player if is_team_consistent else None
        )
        for careers, credited_player in ((before, player), (after, resolved_player)):
            careers[credited_player].append(
                (resolved_player != player, match, runs, wickets)
            )

    def summarize_career(career: list[tuple]) -> tuple:
        reassigned, matches, runs, wickets = zip(*career) if career else [()] * 4
        return sum(reassigned), len(set(matches)), sum(runs), sum(wickets)

    summaries = {
        player: (summarize_career(before[player]), summarize_career(after[player]))
        for player in {*before, *after} - {None}
    }
    expected = [
        (player, old[0], new[0], *old[1:], *new[1:])
        for player, (old, new) in summaries.items()
        if old[0] + new[0]
    ]
    ws = Workspace(spark, str(any_folder), str(tmp_path))
    assert collect_sorted_rows(settle_namesakes(ws).rows) == sorted(expected) != []
    assert collect_sorted_rows(ws.store.read(SETTLEMENTS_TABLE)) == outcomes
    assert {path.name for path in tmp_path.iterdir()} == {
        SETTLEMENTS_TABLE,
        SETTLED_CAREERS_TABLE,
        *SETTLED_FACTS,
    }


def test_ruling_reassigns_runs_to_new_player_and_failed_run_preserves_output(workspace):
    # Player 1 is known from two matches for the Reds. In the third, a namesake scores 6 for the Blues.
    people = [(1, "Ada", 1), (2, "Ada", 1), (3, "Ada", 1), (3, "Ada (2)", 2)]
    matches = [
        {"match_id": match, "team1": "Reds", "team2": "Blues"} for match in (1, 2, 3)
    ]
    namesake_delivery = {
        "match_id": 3,
        "innings_no": 2,
        "batting_team": "Blues",
        "runs_batter": 6,
    }
    ws = workspace(
        ball_by_ball=deliveries(
            *({"match_id": match, "runs_batter": 1} for match in (1, 2, 3)),
            namesake_delivery,
        ),
        dim_match=matches,
        match_people=[
            dict(
                zip(("match_id", "short_name", "final_player_id"), row), person_uuid="u"
            )
            for row in people
        ],
        identity_decisions=[],
        namesake_rulings=[
            {
                "source_order": 1,
                "match_id": 3,
                "team": "Blues",
                "name": "Ada",
                "player_id": 2,
            }
        ],
    )
    assert collect_sorted_rows(settle_namesakes(ws).rows) == [
        (1, 1, 0, 3, 9, 0, 3, 3, 0),
        (2, 0, 1, 0, 0, 0, 1, 6, 0),
    ]
    assert collect_sorted_rows(ws.store.read(SETTLEMENTS_TABLE), "team", "outcome") == [
        ("Blues", "ruled"),
        ("Reds", "accepted"),
    ]

    with pytest.raises(CheckFailed, match="innings repeated in settled_fact_batting"):
        settle_namesakes(workspace(dim_match=matches * 2))
    assert collect_sorted_rows(
        ws.store.read(SETTLED_CAREERS_TABLE), "player_id", "matches", "runs"
    ) == [(1, 3, 3), (2, 1, 6)]
