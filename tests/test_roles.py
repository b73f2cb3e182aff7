"""Tests for role inference, including threshold boundary cases."""

import csv
import io

import pytest

from scorebook.errors import MissingInputError
from scorebook.operators import roles
from scorebook.plans import enrichment as jobs
from scorebook.queries import enrichment as queries
from scorebook.queries.definitions import load_query_sql
from tests.building import deliveries, inbox, read_table, collect_sorted_rows
from tests.comparison import assert_matches_sql

# (matches, innings batted, median position, innings bowled, matches bowled, balls) -> (role, confidence)
CAREERS = {
    (0, 0, None, 0, 0, 0): ("Not Available", "NONE"),
    (1, 0, None, 1, 1, 24): ("Not Available", "NONE"),
    (2, 0, None, 2, 2, 48): ("Bowler", "LOW"),
    (8, 0, None, 2, 2, 2): ("Bowler", "LOW"),
    (9, 0, None, 2, 2, 23): ("Not Available", "NONE"),
    (20, 20, 3.5, 0, 0, 0): ("Top order Batter", "HIGH"),
    (20, 2, 4.0, 0, 0, 0): ("Middle order Batter", "MEDIUM"),
    (8, 3, 7.0, 0, 0, 0): ("Middle order Batter", "MEDIUM"),
    (4, 4, 8.0, 1, 1, 6): ("Batter", "LOW"),
    (5, 5, 2.0, 2, 2, 24): ("Top order Batter", "LOW"),
    (10, 8, 7.0, 6, 6, 90): ("Bowler", "HIGH"),
    (10, 8, 7.0, 6, 6, 89): ("Allrounder", "HIGH"),
    (10, 10, 4.5, 4, 4, 36): ("Batting Allrounder", "HIGH"),
    (10, 10, 4.5, 4, 4, 35): ("Middle order Batter", "HIGH"),
    (10, 10, 6.0, 4, 4, 72): ("Bowling Allrounder", "HIGH"),
    (10, 10, 3.0, 10, 10, 240): ("Allrounder", "HIGH"),
}
PLAYERS = [
    {"player_id": 1, "full_name": "Adaline", "short_name": "Ada"},
    {"player_id": 2, "display_name": "B.O.", "role": "Bowler"},
    {"player_id": 3, "full_name": "CY", "role": " nan"},
]


def test_classifies_role_and_confidence_from_career_features(spark):
    schema = "matches long, bat_innings long, median_position double, bowl_innings long, bowl_matches long, balls long"
    features_df = spark.createDataFrame(list(CAREERS), schema).selectExpr(
        "*",
        "bowl_matches / greatest(matches, 1) AS share",
        "balls / greatest(matches, 1) AS bpm",
        "balls / greatest(bowl_innings, 1) AS bpi",
    )
    classified = roles.classify(features_df).collect()
    assert {
        row[:6]: (row.inferred_role, row.confidence) for row in classified
    } == CAREERS
    assert classified[0].evidence == "no match evidence"
    assert (
        "median position 3.0" in classified[-1].evidence
        and "24.0 balls a match" in classified[-1].evidence
    )


def test_batting_positions_skip_unmatched_names_unless_resolved_by_short_name(frame):
    deliveries_df = frame("ball_by_ball", deliveries({}))
    players_df = frame("dim_player", PLAYERS)
    assert collect_sorted_rows(
        roles.compute_batting_positions(deliveries_df, players_df),
        "player_id",
        "position",
    ) == [(3, 1)]
    with_short_names_df = roles.compute_batting_positions(
        deliveries_df, players_df, ["full_name", "short_name"]
    )
    assert collect_sorted_rows(with_short_names_df, "player_id", "position") == [
        (1, 1),
        (3, 2),
    ]


def test_applies_only_proposals_meeting_min_confidence(spark, frame):
    proposals = [(1, "Batter", "LOW"), (3, "Bowler", "MEDIUM")]
    proposals_df = spark.createDataFrame(
        proposals, "player_id long, inferred_role string, confidence string"
    )
    result = roles.apply_roles(frame("dim_player", PLAYERS), proposals_df, "MEDIUM")
    assert collect_sorted_rows(result.players, "player_id", "role") == [
        (1, None),
        (2, "Bowler"),
        (3, "Bowler"),
    ]


def test_dry_run_on_scorer_csv_does_not_update_player_dimension(workspace, tmp_path):
    ws = workspace(dim_player=[*PLAYERS, {"player_id": 4}])
    csv_text = (
        "GameID,Inning,Striker_ID,Non-Striker,Bowler\n7,1,99,Nobody,Bo\n7,1,1.0,Cy,Bo\n"
    )
    (tmp_path / "in" / "ball_by_ball.csv").write_text(csv_text)
    result = jobs.infer_roles(ws)
    assert collect_sorted_rows(result.rows.drop("evidence")) == [
        (1, 1, 1, 0, "Top order Batter", "LOW"),
        (3, 1, 1, 0, "Top order Batter", "LOW"),
        (4, 0, 0, 0, "Not Available", "NONE"),
    ]
    assert collect_sorted_rows(
        ws.store.read("role_inference_audit"), "median_position"
    ) == [(None,), (1.0,), (2.0,)]
    assert collect_sorted_rows(
        ws.store.read("role_inference_unresolved"), "player_id"
    ) == [(4,)]
    assert collect_sorted_rows(result.reports["confidence"]()) == [
        ("LOW", 2),
        ("NONE", 1),
    ]
    assert ws.store.latest("dim_player") is None


def test_missing_bowler_column_raises(workspace, tmp_path):
    ws = workspace(dim_player=PLAYERS)
    (tmp_path / "in" / "ball_by_ball.csv").write_text(
        "match_id,innings,batter\n7,1,Ada\n"
    )
    with pytest.raises(MissingInputError, match="no column for bowler"):
        jobs.infer_roles(ws)


def test_apply_retains_previous_version_and_is_idempotent(workspace):
    ws = workspace(dim_player=PLAYERS, ball_by_ball=deliveries({}))
    first_run = jobs.infer_roles(ws, apply=True)
    assert dict(collect_sorted_rows(first_run.reports["missing_roles"]())) == {
        "missing_before": 2,
        "applied": 1,
        "missing_after": 1,
    }
    versions = [
        collect_sorted_rows(version.rows.filter("player_id = 3"), "role")
        for version in ws.store.history("dim_player")
    ]
    assert versions == [[("Top order Batter",)], [(" nan",)]]
    assert jobs.apply_inferred_roles(ws).rows.filter("applied").isEmpty()


def test_exports_resolve_players_by_id_with_name_fallback(spark, workspace):
    csv_by_id = (
        "match_id,innings,batter_id,non_striker_id,bowler_id\n1,1,3,99,2\n1,1,1,3,\n"
    )
    csv_by_name = "matchid,inning,over,Striker,Striker_ID,Bowler\n2,1,1,Cy,,Bo\n2,1,0,Cy,1,Bo\n2,1,NA,Nobody,,Bo\n"
    ws = workspace(
        dim_player=PLAYERS,
        landing_files=inbox(("a.csv", 0, csv_by_id), ("b.csv", 0, csv_by_name)),
    )
    features_df = queries.export_role_features(spark, ws.inputs.places)
    expected = [(1, 2, 1.5, 0), (2, 2, None, 4), (3, 2, 1.5, 0)]
    assert (
        collect_sorted_rows(
            features_df, "player_id", "matches", "mean_position", "balls"
        )
        == expected
    )


def test_export_features_match_delivery_table_features(
    spark, workspace, awkward_folder
):
    # Exports do not support negative numbers, so offset the over numbers, preserving their order.
    delivery_rows = sorted(
        read_table(awkward_folder, "ball_by_ball"), key=lambda row: row["delivery_seq"]
    )
    delivery_rows = [
        {**row, "over": None if row["over_no"] is None else row["over_no"] + 1}
        for row in delivery_rows
    ]

    def make_export_file(rows: list[dict]) -> tuple[str, int, str]:
        buffer = io.StringIO()
        header = [
            "match_id",
            "innings_no",
            "over",
            "ball",
            "batter",
            "non_striker",
            "bowler",
        ]
        csv.writer(buffer).writerows(
            [header, *([row[name] for name in header] for row in rows)]
        )
        return "export.csv", 0, buffer.getvalue()

    files = inbox(
        make_export_file(delivery_rows[:1000]), make_export_file(delivery_rows[1000:])
    )
    ws = workspace(
        dim_player=read_table(awkward_folder, "dim_player"), landing_files=files
    )
    features_df = queries.export_role_features(spark, ws.inputs.places)
    assert_matches_sql(
        features_df.toArrow(),
        awkward_folder,
        f"FROM ({load_query_sql('role_features')}) WHERE matches > 0",
    )


def test_proposals_match_apply_inferred_roles_sql(spark, awkward_folder):
    expected_sql = f"""
        SELECT player_id, matches, bat_innings, bowl_innings, if(applied, role, 'Not Available') AS inferred_role,
               confidence
        FROM ({load_query_sql("apply_inferred_roles")}) JOIN ({load_query_sql("role_features")}) USING (player_id)
        WHERE confidence IS NOT NULL"""
    proposals_df = queries.infer_roles(spark, str(awkward_folder))
    assert_matches_sql(
        proposals_df.drop("evidence").toArrow(), awkward_folder, expected_sql
    )
