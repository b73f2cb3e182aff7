"""Test the set-similarity join against a brute-force comparison of all squad pairs."""

from datetime import date
from fractions import Fraction
from itertools import permutations
from random import Random

import pytest

from scorebook.operators import renames
from scorebook.session import materialize
from tests.building import collect_sorted_rows

SQUADS_SCHEMA = "team string, first_date date, last_date date, player_id long"


@pytest.mark.parametrize(
    "min_similarity", [Fraction(1, 20), Fraction(1, 4), Fraction(3, 5)]
)
def test_similarity_join_matches_brute_force(spark, min_similarity):
    rng, teams = Random(1), {}
    for team_no in range(60):
        year, size = rng.randrange(2005, 2020), rng.choice([1, 3, 10, 40, 80])
        squad = {int(rng.paretovariate(0.4)) for _ in range(size)} | set(
            range(-rng.choice([0, 30]), 0)
        )
        teams[f"club {team_no}"] = (
            date(year, 1, 1),
            date(year + rng.randrange(3), 1, 1),
            squad,
        )
    expected = []
    for (old_team, (_, last_date, old_squad)), (
        new_team,
        (first_date, _, new_squad),
    ) in permutations(teams.items(), 2):
        if (
            last_date < first_date
            and (
                jaccard := Fraction(
                    len(old_squad & new_squad), len(old_squad | new_squad)
                )
            )
            >= min_similarity
        ):
            expected.append(
                (
                    old_team,
                    new_team,
                    last_date,
                    first_date,
                    len(old_squad & new_squad),
                    float(jaccard),
                )
            )

    rows = [
        (team, first_date, last_date, player_id)
        for team, (first_date, last_date, squad) in teams.items()
        for player_id in squad
    ]
    actual_df = renames.find_similar_successors(
        materialize(spark.createDataFrame(rows, SQUADS_SCHEMA)),
        min_similarity,
        tile_rows=5,
    )
    assert collect_sorted_rows(actual_df) == sorted(expected) != []


def test_player_in_every_squad_generates_no_candidate_pairs(spark, monkeypatch):
    def join_spy(*args, original_join=renames.join_in_tiles):
        joined_df = original_join(*args)
        candidate_counts.append(joined_df.count())
        return joined_df

    candidate_counts = []
    date_expr = "date_from_unix_date(int(id DIV 25))"
    date_columns = f"{date_expr} AS first_date", f"{date_expr} AS last_date"
    columns = (
        "string(id DIV 25) AS team",
        *date_columns,
        "if(id % 25 = 0, 0, id) AS player_id",
    )
    monkeypatch.setattr(renames, "join_in_tiles", join_spy)
    assert renames.find_similar_successors(
        spark.range(25 * 2000).selectExpr(*columns), renames.MIN_SIMILARITY
    ).isEmpty()
    assert candidate_counts == [0]
