"""Test rename chain resolution against an iterative reference, and the rules for accepting a rename."""

from datetime import date
from random import Random

import pytest

from scorebook.operators import clubs, teams
from scorebook.plans.clubs import build_club_summary
from tests.building import deliveries, collect_sorted_rows


def reference_alias_resolution(successors: dict[str, str], team: str) -> tuple:
    path = [team]
    while path[-1] in successors:
        if successors[path[-1]] in path:
            return team, None, None
        path.append(successors[path[-1]])
    return team, path[-1], len(path) - 1


@pytest.mark.parametrize(
    "steps",
    [
        {},
        {i: i + 1 for i in range(7)},
        {i: Random(i).randrange(34) for i in range(28)} | {0: 1, 1: 2, 2: 1},
    ],
    ids=["none", "one chain", "merging chains and circles"],
)
def test_resolves_each_team_to_final_successor(spark, steps):
    successors = {f"T{team}": f"T{successor}" for team, successor in steps.items()}
    resolved_df = clubs.resolve_successor_chains(
        spark.createDataFrame([*successors.items()], "team string, successor string")
    )
    assert collect_sorted_rows(resolved_df) == sorted(
        reference_alias_resolution(successors, team) for team in successors
    )


def test_aliases_take_precedence_and_squad_similarity_ties_are_ignored(spark, frame):
    unambiguous = [
        ("Ash", "Elm", 0.5),
        ("Ash", "Fir", 0.3),
        ("Bay", "Elm", 0.4),
        ("Box", "Yew", 0.1),
    ]
    tied = [
        ("Oak", "Ivy", 0.3),
        ("Oak", "Rue", 0.3),
        ("Fig", "Gum", 0.6),
        ("Nut", "Gum", 0.6),
    ]
    aliases = {"Reds": "Crimsons", "Blues": None, "Golds": "Golds"}
    overridden = [(team, f"New {team}", 0.9) for team in aliases]
    candidates_df = spark.createDataFrame(
        unambiguous + tied + overridden,
        "old_team string, new_team string, similarity double",
    )
    successors_df = clubs.resolve_successors(
        frame(
            "name_lookups",
            [
                {"kind": "team_alias", "term": old, "target": new}
                for old, new in aliases.items()
            ],
        ),
        clubs.infer_successors(candidates_df, 0.2),
    )
    assert collect_sorted_rows(successors_df) == [
        ("Ash", "Elm", "squad"),
        ("Reds", "Crimsons", "alias"),
    ]


def test_club_stats_aggregate_across_renames_without_merging_cycles(spark, frame):
    matches = [(1, "Reds", "Blues"), (2, " Pinks ", "Greens"), (3, "Reds", "Pinks")]
    scores = [(1, "Reds", 4), (2, "Pinks", 2), (3, "Reds", 1)]
    team_matches_df = teams.team_matches(
        frame(
            "ball_by_ball",
            deliveries(
                *(
                    dict(zip(("match_id", "batting_team", "runs_batter"), s))
                    for s in scores
                )
            ),
        ),
        frame(
            "dim_match",
            [dict(zip(("match_id", "team1", "team2"), match)) for match in matches],
        ),
    )
    renames = [("Reds", "Pinks", "squad"), ("Pinks", "Roses", "alias")]
    renames += [("Blues", "Navies", "alias"), ("Navies", "Blues", "alias")]
    lineage_df = clubs.build_lineages(
        team_matches_df,
        spark.createDataFrame(renames, "team string, successor string, basis string"),
    )
    assert collect_sorted_rows(lineage_df, "team", "club", "renames", "basis") == [
        ("Blues", "Blues", 0, "circular"),
        ("Greens", "Greens", 0, "current"),
        ("Pinks", "Roses", 1, "alias"),
        ("Reds", "Roses", 2, "squad"),
    ]
    club_stats = collect_sorted_rows(
        clubs.aggregate_club_stats(team_matches_df, lineage_df),
        "club",
        "names",
        "matches",
        "runs",
    )
    assert club_stats == [("Blues", 1, 1, 0), ("Greens", 1, 1, 0), ("Roses", 2, 3, 7)]


def test_inferring_renames_from_squad_overlap_is_opt_in(workspace):
    job_workspace = workspace(
        ball_by_ball=deliveries(
            {"runs_batter": 4},
            {"match_id": 2, "batting_team": "Pinks", "runs_batter": 2},
        ),
        dim_match=[
            {"match_id": 1, "team1": "Reds", "match_date": date(2010, 5, 1)},
            {"match_id": 2, "team1": "Pinks", "match_date": date(2011, 5, 1)},
        ],
        match_people=[
            {
                "match_id": n,
                "short_name": "Ada",
                "person_uuid": "u",
                "final_player_id": 1,
            }
            for n in (1, 2)
        ],
        name_lookups=[],
    )
    assert collect_sorted_rows(
        build_club_summary(job_workspace).rows, "club", "runs"
    ) == [("Pinks", 2), ("Reds", 4)]
    merged_summary = build_club_summary(job_workspace, min_similarity=0.5)
    assert collect_sorted_rows(merged_summary.rows, "club", "runs") == [("Pinks", 6)]
    assert collect_sorted_rows(merged_summary.reports["inferred_renames"]()) == [
        ("Reds", "Pinks")
    ]
