"""Test facts, marts and measures against hand-calculated values for two small matches.

Match 1, T20, 1 January 2016:  Reds 16 for 1 (Ada 4, 6 and a wide; Cy 1, 4 byes and bowled), Blues 2 for 1 (Bo run out).
Match 2, ODI, 1 February 2024: Blues 3 for 0 (Bo 2 off a no-ball), Reds 54 for 1 (Ada nine sixes, then caught).
Bo bowls every delivery to the Reds, and Cy every delivery to the Blues.
"""

from datetime import date

import pytest

from scorebook.catalog import QUERIES
from scorebook.operators import facts, links, players
from scorebook.operators.measures import Selection
from scorebook.queries import dashboard
from scorebook.session import side_by_side
from tests.building import deliveries, collect_sorted_rows, write_tables
from tests.comparison import assert_same_rows

ADA, BO, CY = 1, 2, 3
FIRST, SECOND = date(2016, 1, 1), date(2024, 2, 1)
BLUES_BATTING = {
    "batting_team": "Blues",
    "batter": "Bo",
    "non_striker": "Di",
    "bowler": "Cy",
}

TABLES = {
    "ball_by_ball": deliveries(
        {"runs_batter": 4},
        {"runs_batter": 6},
        {"runs_extras": 1, "extras_type": "wides"},
        {"batter": "Cy", "non_striker": "Ada", "runs_batter": 1},
        {"batter": "Cy", "non_striker": "Ada", "runs_extras": 4, "extras_type": "byes"},
        {
            "batter": "Cy",
            "non_striker": "Ada",
            "wicket": 1,
            "wicket_type": "bowled",
            "player_out": "Cy",
        },
        {**BLUES_BATTING, "innings_no": 2, "runs_batter": 2},
        {
            **BLUES_BATTING,
            "innings_no": 2,
            "wicket": 1,
            "wicket_type": "run out",
            "player_out": "Bo",
        },
        {
            **BLUES_BATTING,
            "match_id": 2,
            "runs_batter": 2,
            "runs_extras": 1,
            "extras_type": "noballs",
        },
        *[{"match_id": 2, "innings_no": 2, "runs_batter": 6}] * 9,
        {
            "match_id": 2,
            "innings_no": 2,
            "wicket": 1,
            "wicket_type": "caught",
            "player_out": "Ada",
        },
    ),
    "dim_match": [
        {
            "match_id": match_id,
            "match_date": match_date,
            "format": format,
            "season": str(match_date.year),
            "event_name": event,
        }
        | {"venue": "Oval", "team1": "Reds", "team2": "Blues"}
        for match_id, match_date, format, event in (
            (1, FIRST, "T20", "Cup"),
            (2, SECOND, "ODI", None),
        )
    ],
    "match_people": [
        {
            "match_id": match_id,
            "short_name": name,
            "person_uuid": f"u-{name}",
            "final_player_id": player_id,
        }
        for match_id in (1, 2)
        for name, player_id in (("Ada", ADA), ("Bo", BO), ("Cy", CY))
    ],
    "dim_player": [
        {"player_id": n, "short_name": name}
        for n, name in enumerate(("Ada", "Bo", "Cy", "Di"), start=1)
    ],
    "match_reports": [
        {"source_order": n, "match_id": n, "status": "completed"} for n in (1, 2)
    ],
    "identity_decisions": [],
}

# Maps each query to the subset of columns to compare, followed by all expected rows.
EXPECTED = {
    "fact_batting": (
        "match_id player_id opponent_team format runs balls_faced fours sixes dismissed",
        (1, ADA, "Blues", "T20", 10, 3, 1, 1, False),
        (1, CY, "Blues", "T20", 1, 3, 0, 0, True),
        (1, BO, "Reds", "T20", 2, 2, 0, 0, True),
        (2, BO, "Reds", "ODI", 2, 1, 0, 0, False),
        (2, ADA, "Blues", "ODI", 54, 10, 0, 9, True),
    ),
    "fact_bowling": (
        "match_id player_id bowling_team legal_balls runs_conceded wickets extras_conceded",
        (1, BO, "Blues", 5, 12, 1, 1),
        (1, CY, "Reds", 2, 2, 0, 0),
        (2, CY, "Reds", 0, 3, 0, 1),
        (2, BO, "Blues", 10, 54, 1, 0),
    ),
    "player_match_batting": (
        "player_id match_id strike_rate dismissals not_out",
        (ADA, 1, 333.33, 0, 1),
        (ADA, 2, 540.0, 1, 0),
        (BO, 1, 100.0, 1, 0),
        (BO, 2, 200.0, 0, 1),
        (CY, 1, 33.33, 1, 0),
    ),
    "player_match_bowling": (
        "player_id match_id opponent_team economy bowling_strike_rate",
        (BO, 1, "Reds", 14.4, 5.0),
        (BO, 2, "Reds", 32.4, 10.0),
        (CY, 1, "Blues", 6.0, None),
        (CY, 2, "Blues", None, None),
    ),
    "player_match_bowling_with_extras": (
        "player_id match_id extras_conceded wides_conceded noballs_conceded byes all_extras",
        (BO, 1, 1, 1, 0, 4, 5),
        (BO, 2, 0, 0, 0, 0, 0),
        (CY, 1, 0, 0, 0, 0, 0),
        (CY, 2, 1, 0, 1, 0, 1),
    ),
    "player_summary": (
        "player_id matches runs batting_average strike_rate wickets bowling_average economy sixes fifties",
        (ADA, 2, 64, 64.0, 6400 / 13, 0, None, None, 10, 1),
        (BO, 2, 4, 4.0, 400 / 3, 2, 33.0, 26.4, 0, 0),
        (CY, 2, 1, 1.0, 100 / 3, 0, None, 15.0, 0, 0),
    ),
    **{
        query: (
            f"player_id {dimension} runs runs_conceded",
            *(
                (ADA, first_value, 10, 0),
                (BO, first_value, 2, 12),
                (CY, first_value, 1, 2),
            ),
            *(
                (ADA, second_value, 54, 0),
                (BO, second_value, 2, 54),
                (CY, second_value, 0, 3),
            ),
        )
        for query, dimension, first_value, second_value in (
            ("player_career_by_format", "format", "T20", "ODI"),
            ("player_by_season", "season", "2016", "2024"),
            ("player_vs_tournament", "event_name", "Cup", None),
        )
    },
    "player_vs_team": (
        "player_id opponent_team matches runs wickets",
        *((ADA, "Blues", 2, 64, 0), (BO, "Reds", 2, 4, 2), (CY, "Blues", 2, 1, 0)),
    ),
    "batter_vs_bowler": (
        "batter_id bowler_id matches balls runs dismissals average",
        *(
            (ADA, BO, 2, 13, 64, 1, 64.0),
            (CY, BO, 1, 3, 1, 1, 1.0),
            (BO, CY, 2, 3, 4, 0, None),
        ),
    ),
    "batting_form_trend": (
        "player_id match_no form_runs form_average",
        *(
            (ADA, 1, 10, None),
            (ADA, 2, 64, 64.0),
            (BO, 1, 2, 2.0),
            (BO, 2, 4, 4.0),
            (CY, 1, 1, 1.0),
        ),
    ),
    "bowling_form_trend": (
        "player_id match_no form_wickets form_economy form_average",
        *(
            (BO, 1, 1, 14.4, 12.0),
            (BO, 2, 2, 26.4, 33.0),
            (CY, 1, 0, 6.0, None),
            (CY, 2, 0, 15.0, None),
        ),
    ),
    "player_profile": (
        "player_id matches best_score best_wickets best_conceded",
        *(
            (ADA, 2, 54, None, None),
            (BO, 2, 2, 1, 12),
            (CY, 2, 1, 0, 2),
            (4, 0, None, None, None),
        ),
    ),
    "build_career_span": (
        "player_id career_start career_end dataset_matches",
        *((player_id, FIRST, SECOND, 2) for player_id in (ADA, BO, CY)),
        (4, None, None, None),
    ),
    "match_summary": (
        "match_id innings deliveries legal_balls runs extras wickets fours sixes run_rate",
        (1, 2, 8, 7, 18, 5, 2, 1, 1, 108 / 7),
        (2, 2, 11, 10, 57, 1, 1, 0, 9, 34.2),
    ),
    "team_summary": (
        "team matches runs balls_faced wickets_taken runs_conceded legal_balls strike_rate economy",
        ("Reds", 2, 70, 16, 1, 5, 2, 437.5, 15.0),
        ("Blues", 2, 5, 3, 2, 70, 15, 500 / 3, 28.0),
    ),
    "team_measures": (
        "team format runs",
        *(
            ("Reds", "T20", 16),
            ("Reds", "ODI", 54),
            ("Blues", "T20", 2),
            ("Blues", "ODI", 3),
        ),
    ),
    "team_vs_tournament": (
        "team event_name wickets_taken",
        *(
            ("Reds", "Cup", 1),
            ("Reds", None, 0),
            ("Blues", "Cup", 1),
            ("Blues", None, 1),
        ),
    ),
    "head_to_head_summary": (
        "team opponent meetings last_date runs_for runs_against wickets_lost wickets_taken",
        ("Reds", "Blues", 2, SECOND, 70, 5, 2, 1),
        ("Blues", "Reds", 2, SECOND, 5, 70, 1, 2),
    ),
    "tournament_summary": ("event_name matches runs", ("Cup", 1, 18), (None, 1, 57)),
    "season_summary": ("season teams wickets", ("2016", 2, 2), ("2024", 2, 1)),
    "format_summary": ("format legal_balls", ("T20", 7), ("ODI", 10)),
    "venue_summary": (
        "venue matches teams first_date last_date run_rate",
        ("Oval", 2, 2, FIRST, SECOND, 450 / 17),
    ),
    "overview_kpis": (
        "players matches teams tournaments venues deliveries runs sixes",
        (4, 2, 2, 1, 1, 19, 75, 10),
    ),
    "recent_matches": (
        "team rank match_id runs_for runs_against",
        *(
            ("Reds", 1, 2, 54, 3),
            ("Reds", 2, 1, 16, 2),
            ("Blues", 1, 2, 3, 54),
            ("Blues", 2, 1, 2, 16),
        ),
    ),
    "team_top_players": (
        "team board rank player_id total",
        *(("Reds", "batting", 1, ADA, 64), ("Reds", "batting", 2, CY, 1)),
        *(("Blues", "batting", 1, BO, 4), ("Blues", "bowling", 1, BO, 2)),
    ),
    "batting_measures": (
        "matches innings runs fifties average",
        (2, 5, 69, 1, 23.0),
        *[(1, 3, 13, 0, 6.5), (1, 2, 56, 1, 56.0)] * 7,
    ),
    "bowling_measures": (
        "grain player_id format matches wickets",
        ("all", None, None, 2, 2),
        *(("player", BO, None, 2, 2), ("player", CY, None, 2, 0)),
        *(("format", None, format, 1, 1) for format in ("T20", "ODI")),
        *(
            ("player,format", n, format, 1, int(n == BO))
            for n in (BO, CY)
            for format in ("T20", "ODI")
        ),
    ),
    "sliced_measures": ("player_id team runs", (ADA, "Reds", 10), (CY, "Reds", 1)),
    "sliced_bowling_measures": (
        "player_id team matches legal_balls average economy",
        (CY, "Reds", 1, 2, None, 6.0),
    ),
    "sliced_team_measures": (
        "team matches runs economy",
        ("Reds", 1, 16, 6.0),
        ("Blues", 1, 2, 19.2),
    ),
    "match_results": (
        "match_id winner margin_type margin",
        (1, "Reds", "runs", 14),
        (2, "Reds", "wickets", 9),
    ),
    "reconcile_match_runs": (
        "match_id total_runs batter_runs extras gap innings_rule balanced",
        *((1, 18, 13, 5, 0, 14, True), (2, 57, 56, 1, 0, 57, True)),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(write_tables(tmp_path_factory.mktemp("two_matches"), **TABLES))


@pytest.fixture(scope="module")
def answers(spark, folder):
    query_tasks = (
        lambda name=name: QUERIES[name](spark, folder).collect() for name in EXPECTED
    )
    return dict(zip(EXPECTED, side_by_side(spark, *query_tasks)))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(answers, name):
    columns, *expected = EXPECTED[name]
    assert_same_rows(
        [tuple(row[column] for column in columns.split()) for row in answers[name]],
        expected,
    )


@pytest.mark.parametrize(
    ("selection", "conceded_by_player", "conceded_by_team"),
    [
        (Selection(), [(BO, 66), (CY, 5)], [("Blues", 70), ("Reds", 5)]),
        (Selection(teams=["Blues"], matches=[1]), [(BO, 12)], [("Blues", 16)]),
        (
            Selection(players=[CY], formats=["ODI"], seasons=["2024"]),
            [(CY, 3)],
            [("Blues", 54), ("Reds", 3)],
        ),
        (
            Selection(tournaments=["Cup"]),
            [(BO, 12), (CY, 2)],
            [("Blues", 16), ("Reds", 2)],
        ),
        (Selection(players=[4]), [], []),
    ],
)
def test_bowling_and_team_measures_respect_filters(
    spark, folder, selection, conceded_by_player, conceded_by_team
):
    bowling_df = dashboard.sliced_bowling_measures(spark, folder, selection)
    assert (
        collect_sorted_rows(bowling_df, "player_id", "runs_conceded")
        == conceded_by_player
    )
    teams_df = dashboard.sliced_team_measures(spark, folder, selection)
    assert collect_sorted_rows(teams_df, "team", "runs_conceded") == conceded_by_team


def test_form_uses_five_match_rolling_window_ordered_by_date_nulls_last(frame):
    match_dates = {
        1: None,
        **{match_id: date(2020, 1, 9 - match_id) for match_id in range(2, 8)},
    }
    deliveries_df = frame(
        "ball_by_ball",
        deliveries(*({"match_id": n, "runs_batter": n} for n in match_dates)),
    )
    people_df = frame(
        "match_people",
        [
            {"match_id": n, "short_name": "Ada", "final_player_id": ADA}
            for n in match_dates
        ],
    )
    matches_df = frame(
        "dim_match",
        [
            {"match_id": n, "match_date": match_date}
            for n, match_date in match_dates.items()
        ],
    )
    form_df = players.batting_form(
        facts.build_player_innings(deliveries_df, links.build_match_links(people_df)),
        matches_df,
    )
    assert [
        runs for _, runs in collect_sorted_rows(form_df, "match_no", "form_runs")
    ] == [7, 13, 18, 22, 25, 20, 15]
