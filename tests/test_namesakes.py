"""Test namesake proposals against a brute-force reference, and identity decisions applied to the player dimension."""

import re
from collections import Counter, defaultdict
from itertools import permutations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.errors import CheckFailed
from scorebook.operators import survivorship
from scorebook.operators.namesakes import (
    assign_namesakes,
    compute_optimal_assignment_mask,
)
from scorebook.plans import identity
from scorebook.plans.identity_map import RESOLVED_MAP_TABLE
from scorebook.plans.workspace import Workspace
from scorebook.queries.definitions import load_query_sql
from tests.building import collect_sorted_rows
from tests.comparison import create_duckdb_connection
from tests.test_jobs import versions


def fact_name(name: str) -> str:
    return re.sub(r"\s\([0-9]+\)\Z", "", name).strip()


def reference_proposals(slots: set[tuple], match_players: set[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    candidates = defaultdict(set)
    for match_id, team, name in slots:
        groups[match_id, fact_name(name)].append((team, name))
    for match_id, name, player_id in match_players:
        candidates[match_id, fact_name(name)].add(player_id)
    unambiguous_keys = [key for key in groups if len(candidates[key]) == 1]
    known_appearances = {
        (key[0], team, *candidates[key])
        for key in unambiguous_keys
        for team, _ in groups[key]
    }
    support = Counter((team, player_id) for _, team, player_id in known_appearances)
    rows = []

    for key, group in groups.items():
        options = (
            [None, *(player for player in candidates[key] if support[team, player])]
            for team, _ in group
        )
        scores = {
            assignment: sum(
                support[team, player] for (team, _), player in zip(group, assignment)
            )
            for assignment in product(*options)
            if all(
                count == 1
                for player, count in Counter(assignment).items()
                if player is not None
            )
        }
        optimal = [
            assignment
            for assignment, score in scores.items()
            if score == max(scores.values())
        ]
        for (team, name), (first_id, *other_ids) in (
            zip(group, map(set, zip(*optimal))) if len(candidates[key]) > 1 else ()
        ):
            status = (
                "tied"
                if other_ids
                else "unassigned" if first_id is None else "proposed"
            )
            proposal = (
                (first_id, support[team, first_id])
                if status == "proposed"
                else (None, None)
            )
            rows.append(
                (key[0], team, name, key[1], len(candidates[key]), status, *proposal)
            )
    return sorted(rows)


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 5), st.sampled_from([2, 4, 1000]), st.integers(0, 10**6))
def test_optimal_assignment_mask_matches_brute_force(size, weight_bound, seed):
    weights = np.random.default_rng(seed).integers(0, weight_bound, (size, size))
    scores = {
        columns: weights[range(size), columns].sum()
        for columns in permutations(range(size))
    }
    expected = {
        cell
        for columns in scores
        if scores[columns] == max(scores.values())
        for cell in enumerate(columns)
    }
    assert set(zip(*np.nonzero(compute_optimal_assignment_mask(weights)))) == expected


def test_ambiguous_name_assignment_matches_brute_force(spark):
    rng = Random(1)
    teams = ("Reds", "Blues", "Greens", "Golds")
    names = ("A Esk", "A Esk (2)", " A Esk")
    slots, match_players = set(), set()
    for match_id in range(300):
        is_unambiguous = match_id < 30
        slot_count, namesake_count = (
            (1, 1) if is_unambiguous else (rng.randint(1, 4), rng.randint(2, 7))
        )
        slots |= {
            (match_id, rng.choice(teams), rng.choice(names)) for _ in range(slot_count)
        }
        match_players |= {
            (match_id, "A Esk", player)
            for player in rng.sample(range(9), namesake_count)
        }
    proposals_df = assign_namesakes(
        spark.createDataFrame(sorted(slots), "match_id long, team string, name string"),
        spark.createDataFrame(
            sorted(match_players), "match_id long, fact_name string, player_id long"
        ),
    )
    expected = reference_proposals(slots, match_players)
    assert collect_sorted_rows(proposals_df) == expected and {
        row[5] for row in expected
    } == {"proposed", "tied", "unassigned"}


def test_namesake_job_writes_only_proposals_table(spark, any_folder, tmp_path):
    ws = Workspace(spark, str(any_folder), str(tmp_path))
    identity.assign_match_namesakes(ws)
    with create_duckdb_connection(any_folder) as connection:
        slots = connection.sql(
            f"SELECT match_id, team, name FROM ({load_query_sql('team_lines')}) WHERE team IS NOT NULL"
        )
        match_players = connection.sql(
            f"""SELECT match_id, short_name, coalesce(canonical_id, final_player_id) FROM match_people
                LEFT JOIN ({load_query_sql("decided_ids")}) USING (person_uuid) WHERE final_player_id IS NOT NULL"""
        )
        expected = reference_proposals(
            set(slots.fetchall()), set(match_players.fetchall())
        )
    assert collect_sorted_rows(ws.store.read("namesake_proposals")) == expected != []
    assert [path.name for path in tmp_path.iterdir()] == ["namesake_proposals"]


@pytest.fixture
def decided(workspace):
    """Return a workspace with decisions to merge players 2 and 3 into 1 and split a namesake of 4 off as 9."""
    people = [
        ("Ada", "a", 1),
        ("A Arden", "b", 2),
        ("Ada A", "c", 3),
        ("Bo", "d", 4),
        (" Bo (2)", "e", 4),
    ]
    decisions = [
        ("b", "USE_CANONICAL_ID", 1),
        ("c", "USE_CANONICAL_ID", 1),
        ("e", "CREATE_NEW_ID", 9),
    ]
    return workspace(
        dim_player=[
            {
                "player_id": 1,
                "short_name": "Ada",
                "role": "nan",
                "country": "Not Available",
            },
            {"player_id": 2, "short_name": "A Arden", "role": " Batter"},
            {
                "player_id": 3,
                "short_name": "Ada A",
                "role": "Bowler",
                "key_profile": "33",
            },
            {"player_id": 4, "short_name": "Bo"},
        ],
        match_people=[
            dict(zip(("short_name", "person_uuid", "final_player_id"), row), match_id=1)
            for row in people
        ],
        identity_decisions=[
            dict(
                zip(("person_uuid", "action", "new_player_id"), row), source_order=order
            )
            for order, row in enumerate(decisions)
        ],
        people_registry=[
            {"source_order": n, "identifier": "e ", "key_profile": key}
            for n, key in enumerate(" 75")
        ],
    )


def test_survivorship_fills_only_missing_values_and_is_idempotent(decided):
    # Applying decisions replaces the old IDs in the stored map, but those IDs must still be marked as retired.
    decided.identities.publish("all")
    first_run_df = identity.apply_decisions_to_dimension(decided).rows
    assert collect_sorted_rows(
        first_run_df,
        "player_id",
        "short_name",
        "role",
        "country",
        "key_profile",
        "status",
        "merged_into",
    ) == [
        (1, "Ada", " Batter", "Not Available", "33", "kept", None),
        (2, "A Arden", " Batter", None, None, "retired", 1),
        (3, "Ada A", "Bowler", None, "33", "retired", 1),
        (4, "Bo", None, None, None, "kept", None),
        (9, "Bo (2)", None, None, "7", "added", None),
    ]
    audit_counts = Counter(
        collect_sorted_rows(
            decided.store.read("dimension_decision_audit"), "player_id", "change"
        )
    )
    assert audit_counts == {
        (1, "filled"): 2,
        (2, "retired"): 1,
        (3, "retired"): 1,
        (9, "added"): 1,
        (9, "filled"): 2,
    }

    rerun_df = identity.apply_decisions_to_dimension(decided).rows
    assert (
        collect_sorted_rows(rerun_df.drop("status"))
        == collect_sorted_rows(first_run_df.drop("status"))
        and rerun_df.filter("status = 'added'").isEmpty()
    )
    assert (
        versions(decided.store, "dim_player") == 3
        and versions(decided.store, RESOLVED_MAP_TABLE) == 1
    )


def test_dimension_is_not_published_when_quality_checks_fail(decided, monkeypatch):
    def corrupt_dimension(players_df, *_):
        return (
            players_df.filter("player_id != 4")
            .union(players_df.filter("player_id = 2"))
            .replace("Ada", "Eve")
        )

    monkeypatch.setattr(survivorship, "apply_to_dimension", corrupt_dimension)
    with pytest.raises(
        CheckFailed, match="players lost.*repeated player ids.*usable values changed"
    ):
        identity.apply_decisions_to_dimension(decided)
    assert versions(decided.store, "dim_player") == 1
