"""Tests for ratings, sketches and fitted models against a Python reference, error bounds and held-out players."""

import math
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from scorebook.learning import roles
from scorebook.operators.links import build_match_links
from scorebook.queries import dashboard, enrichment, identity, players
from scorebook.sources.tables import TableReader
from tests.building import deliveries, read_table, collect_sorted_rows, write_tables
from tests.comparison import assert_same_rows, create_duckdb_connection


def select(folder, query: str) -> list[tuple]:
    with create_duckdb_connection(folder) as connection:
        return connection.sql(query).fetchall()


def reference_ratings(balls: list[tuple[str, str, int]]) -> list[tuple]:
    mean_runs = sum(runs for _, _, runs in balls) / len(balls)
    matchups_by_player = defaultdict(list)
    for batter, bowler, runs in balls:
        matchups_by_player["batter", batter].append((("bowler", bowler), runs))
        matchups_by_player["bowler", bowler].append((("batter", batter), runs))
    effects = dict.fromkeys(matchups_by_player, 0.0)
    for role in ("batter", "bowler") * 10:
        for player, matchups in matchups_by_player.items():
            if player[0] == role:
                effects[player] = sum(
                    runs - mean_runs - effects[opponent] for opponent, runs in matchups
                ) / (len(matchups) + 60)
    return [
        (
            *player,
            len(matchups),
            100 * sum(runs for _, runs in matchups) / len(matchups),
            100 * (mean_runs + effects[player]),
        )
        for player, matchups in matchups_by_player.items()
    ]


def test_ratings_match_ball_by_ball_reference_fit(spark, awkward_folder):
    query = """SELECT format, list((batter, bowler, runs_batter)) FROM ball_by_ball JOIN dim_match USING (match_id)
                   WHERE format || batter || bowler || runs_batter IS NOT NULL GROUP BY format"""
    expected = [
        (match_format, *row)
        for match_format, balls in select(awkward_folder, query)
        for row in reference_ratings(balls)
    ]
    assert_same_rows(
        collect_sorted_rows(
            players.opponent_adjusted_ratings(spark, str(awkward_folder))
        ),
        expected,
    )


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_folder, data_folder):
    return awkward_folder if request.param == "awkward" else data_folder / request.param


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    query = """
        SELECT ['format,season', 'format', '', 'all'][grouping(format, season) + 1], format, season,
               count(*), count(DISTINCT batter), count(DISTINCT bowler), count(DISTINCT (batter, bowler))
        FROM ball_by_ball LEFT JOIN dim_match USING (match_id)
        WHERE batter || bowler IS NOT NULL GROUP BY ROLLUP (format, season)"""
    exact = {row[:3]: row[3:] for row in select(folder, query)}
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            dashboard.approx_distinct_matchups(spark, str(folder))
        )
    }
    assert estimated.keys() == exact.keys()
    for group, (ball_count, *distinct_counts) in exact.items():
        assert estimated[group][0] == ball_count
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_approx_percentiles_are_observed_scores_within_half_percent_rank_error(
    spark, folder
):
    query = """
        SELECT format, innings_no, list(score ORDER BY score)
        FROM (SELECT match_id, innings_no, batter, coalesce(sum(runs_batter), 0) AS score
              FROM ball_by_ball GROUP BY ALL)
        LEFT JOIN dim_match USING (match_id) WHERE batter IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in select(folder, query)}
    estimated = dashboard.approx_score_percentiles(spark, str(folder)).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        scores = exact[row.format, row.innings_no]
        assert (row.scores, row.max_score) == (
            len(scores),
            scores[-1],
        ) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * len(scores))
            max_rank = math.ceil((quantile + 0.005) * len(scores))
            assert estimate in scores[max(min_rank - 1, 0) : max_rank]


def test_holdout_labels_do_not_leak_and_predictions_are_deterministic(
    spark, data_folder
):
    folder = str(data_folder / "sf0.01")
    deliveries_df, players_df, people_df = TableReader(spark, folder).read_all(
        "ball_by_ball", "dim_player", "match_people"
    )
    relabelled_df = players_df.withColumn(
        "role", F.expr("if(player_id % 5 = 0, 'Bowler', role)")
    )
    predictions_df = roles.predict_roles(
        deliveries_df.repartition(3), relabelled_df, build_match_links(people_df)
    )
    columns = ("player_id", "predicted", "probability")
    assert collect_sorted_rows(predictions_df, *columns) == collect_sorted_rows(
        enrichment.learn_player_roles(spark, folder), *columns
    )


def test_every_player_with_an_appearance_gets_a_prediction(spark, awkward_folder):
    query = """
        SELECT player_id, count(DISTINCT match_id)
        FROM (SELECT match_id, unnest([batter, non_striker, bowler]) AS short_name FROM ball_by_ball)
        JOIN (SELECT match_id, short_name, min(final_player_id) AS player_id FROM match_people
              GROUP BY ALL HAVING count(DISTINCT final_player_id) = 1) USING (match_id, short_name)
        SEMI JOIN dim_player USING (player_id) GROUP BY ALL"""
    predictions = enrichment.learn_player_roles(spark, str(awkward_folder)).collect()
    assert_same_rows([row[:2] for row in predictions], select(awkward_folder, query))
    assert all(
        row.predicted in roles.LABELS and 1 / 3 <= row.probability <= 1
        for row in predictions
    )


@pytest.mark.parametrize(
    ("role", "probability"), [(None, 1 / 3), (" Opening Batter", 1.0)]
)
def test_roles_are_predicted_with_fewer_than_two_training_classes(
    frame, role, probability
):
    people = [
        {"match_id": 1, "short_name": "Ada", "person_uuid": "u", "final_player_id": 1}
    ]
    players_df = frame("dim_player", [{"player_id": 1, "role": role}])
    links = build_match_links(frame("match_people", people))
    (prediction,) = roles.predict_roles(
        frame("ball_by_ball", deliveries({})), players_df, links
    ).collect()
    assert prediction.probability == pytest.approx(probability) and (
        role is None or prediction.predicted == "Batter"
    )


@pytest.mark.parametrize("with_examples", [True, False])
def test_same_name_players_get_all_candidates_with_date_match_ranked_first(
    spark, data_folder, tmp_path, with_examples
):
    folder = data_folder / "sf0.01"
    year_by_id = dict(zip(range(-5, 0), range(1970, 2020, 10)))
    row_factories = {
        "dim_player": lambda n, day: {
            "player_id": n,
            "short_name": "A Khan",
            "career_start": day,
            "career_end": day,
        },
        "people_registry": lambda n, _: {
            "source_order": n,
            "identifier": f"khan{n}",
            "name": "A Khan",
        },
        "match_people": lambda n, _: {
            "match_id": n,
            "short_name": "A Khan",
            "person_uuid": f"khan{n}",
        },
        "dim_match": lambda n, day: {"match_id": n, "match_date": day},
    }
    for table, make_row in row_factories.items():
        rows = read_table(folder, table) * with_examples + [
            make_row(n, date(year, 1, 1)) for n, year in year_by_id.items()
        ]
        write_tables(tmp_path, **{table: rows})
    candidates_df = identity.learn_identity_links(spark, str(tmp_path)).filter(
        "player_id < 0 AND registry_name = 'A Khan'"
    )
    assert collect_sorted_rows(candidates_df, "player_id", "rank") == [
        (n, rank) for n in year_by_id for rank in range(1, 6)
    ]
    assert collect_sorted_rows(
        candidates_df.filter("rank = 1"), "player_id", "person_uuid"
    ) == [(n, f"khan{n}") for n in year_by_id]


def test_common_name_retains_candidates_with_mismatched_or_unknown_debut(
    spark, tmp_path
):
    # Synthetic people sharing a name: 104 who played alongside a Norland player (one per year) and one who never played.
    years = range(1900, 2004)
    names = {
        1950: "A Khan",
        1951: "A Khan",
        1952: "A Khan",
        1953: "B Khan",
        1954: "A Kahn",
    }
    unresolved_players = [
        {
            "player_id": year,
            "short_name": name,
            "country": "Norland",
            "career_start": date(year + 1 + year % 3, 1, 1),
        }
        for year, name in names.items()
    ]
    teammate_rows = [
        {"match_id": year, "person_uuid": "cole", "final_player_id": 1}
        for year in years
    ]
    folder = write_tables(
        tmp_path,
        dim_player=[
            *unresolved_players,
            {"player_id": 1, "short_name": "B Cole", "country": "Norland"},
        ],
        people_registry=[
            {"source_order": n, "identifier": f"khan{n}", "name": "A Khan"}
            for n in (0, *years)
        ],
        match_people=teammate_rows
        + [{"match_id": year, "person_uuid": f"khan{year}"} for year in years],
        dim_match=[
            {"match_id": year, "match_date": date(year, 1, 1)} for year in years
        ],
    )
    candidates_df = identity.learn_identity_links(spark, str(folder)).filter(
        "player_id > 1"
    )
    assert collect_sorted_rows(candidates_df, "player_id", "person_uuid") == [
        (player_id, f"khan{n}") for player_id in names for n in (0, *years)
    ]


def test_link_candidates_are_well_formed_on_dirty_data(spark, awkward_folder):
    candidates_by_player = defaultdict(list)
    for row in (
        identity.learn_identity_links(spark, str(awkward_folder))
        .orderBy("rank")
        .collect()
    ):
        candidates_by_player[row.player_id].append(row)
    players_without_external_id = select(
        awkward_folder, "SELECT player_id FROM dim_player WHERE key_profile IS NULL"
    )
    assert players_without_external_id and all(
        player_id in candidates_by_player
        for (player_id,) in players_without_external_id
    )
    for candidates in candidates_by_player.values():
        if candidates[0].person_uuid is None:
            assert [(row.rank, row.probability) for row in candidates] == [(None, None)]
            continue
        probabilities = [row.probability for row in candidates]
        assert [row.rank for row in candidates] == list(range(1, len(candidates) + 1))
        assert len({row.person_uuid for row in candidates}) == len(candidates)
        assert (
            probabilities == sorted(probabilities, reverse=True)
            and 0 <= probabilities[-1] <= probabilities[0] <= 1
        )
