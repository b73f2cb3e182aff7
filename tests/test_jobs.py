"""Tests for batch job outputs, quality checks, reports and rerun behaviour."""

import csv
from pathlib import Path

import pytest

from scorebook.errors import CheckFailed, MissingInputError
from scorebook.operators import checks, corrections
from scorebook.plans import (
    dashboard,
    facts,
    identity,
    ingestion,
    merging,
    model,
    quality,
    records,
)
from scorebook.plans.workspace import Workspace
from scorebook.queries.definitions import load_query_sql
from scorebook.sources.releases import publish_release, read_release
from scorebook.sources.store import TableStore
from scorebook.sources.tables import Places, TableReader
from tests.building import deliveries, make_match_document, inbox, collect_sorted_rows
from tests.comparison import assert_matches_sql

PEOPLE = [
    {"match_id": 1, "short_name": "Ada", "person_uuid": "u-ada", "final_player_id": 1},
    {"match_id": 1, "short_name": "Bo", "person_uuid": "u-bo", "final_player_id": 2},
]


@pytest.fixture
def awkward(spark, awkward_folder, tmp_path):
    return Workspace(spark, str(awkward_folder), str(tmp_path))


def read_csv_rows(store: TableStore, table: str) -> list[dict]:
    """Read the latest version of a table directly from its CSV files, as an external consumer would."""
    rows = []
    for part_file in sorted(Path(store.latest(table).path).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def versions(store: TableStore, table: str) -> int:
    return len(list(store.history(table)))


def fail(*_):
    raise ConnectionError("the cluster went away")


def test_innings_batting_is_overwritten_unless_batter_has_two_teams(workspace):
    for runs in (1, 4):
        ws = workspace(ball_by_ball=deliveries({"runs_batter": runs}))
        assert not records.build_innings_batting(ws).refusals
    result = records.build_innings_batting(
        workspace(ball_by_ball=deliveries({}, {"batting_team": "Blues"}))
    )
    assert result.rows.count() == 2 and "two teams" in result.refusals[0]
    assert [
        row["runs"] for row in read_csv_rows(ws.store, "player_innings_batting")
    ] == ["4"]


def test_job_requires_only_the_columns_it_uses(workspace, tmp_path):
    ws = workspace()
    (tmp_path / "in" / "ball_by_ball.csv").write_text(
        "match_id,bowler,runs_batter,runs_extras\n1,Bo,0,\n1,Bo,4.0,0\n"
    )
    assert collect_sorted_rows(records.build_bowler_dot_balls(ws).rows) == [
        (1, "Bo", 1)
    ]
    with pytest.raises(MissingInputError, match="innings_no, over_no, extras_type"):
        records.build_bowler_maidens(ws)


def test_six_record_tables_are_stored_separately(workspace):
    ws = workspace(ball_by_ball=deliveries(*[{"runs_batter": 6}] * 9))
    result = records.build_record_tables(ws)
    assert [
        len(read_csv_rows(ws.store, table)) for table in records.RECORD_TABLES.values()
    ] == [1, 1, 1, 0, 2, 2]
    assert read_csv_rows(ws.store, "fastest_50")[0]["balls_to_50"] == "9"
    assert (
        collect_sorted_rows(result.reports["repeated_keys"](), "repeated_keys")
        == [(0,)] * 6
    )


def test_extras_breakdown_overwrites_stale_columns_and_preserves_others(
    workspace, tmp_path
):
    wide = {"extras_type": "wides", "runs_extras": 5}
    ws = workspace(
        ball_by_ball=deliveries(wide), match_people=PEOPLE, identity_decisions=[]
    )
    (tmp_path / "in" / "player_match_bowling.csv").write_text(
        "player_id,match_id,byes,note\n2,1,9,kept\n3,1,9,idle\n"
    )
    for _ in range(2):
        facts.add_bowling_extras_breakdown(ws)
        stored_df = ws.store.read("player_match_bowling")
        assert collect_sorted_rows(stored_df) == [
            (2, 1, "kept", 5, 0, 0, 0, 0, 5),
            (3, 1, "idle", 0, 0, 0, 0, 0, 0),
        ]

    ws.store.write("player_match_bowling", stored_df.union(stored_df))
    with pytest.raises(CheckFailed, match="repeated keys in player_match_bowling"):
        facts.add_bowling_extras_breakdown(ws)


def test_fact_build_fails_when_duplicate_match_fans_out_innings(workspace):
    ws = workspace(
        ball_by_ball=deliveries({}),
        match_people=PEOPLE,
        dim_match=[{"match_id": 1}] * 2,
    )
    with pytest.raises(CheckFailed, match="innings added or lost"):
        facts.build_fact_batting(ws)
    assert ws.store.latest("fact_batting") is None


def test_totals_reflect_identity_decisions_without_reaggregating_deliveries(workspace):
    def make_split_decisions(new_id: int) -> list[dict]:
        return [
            {
                "source_order": 1,
                "person_uuid": "u-ada",
                "action": "CREATE_NEW_ID",
                "new_player_id": new_id,
            }
        ]

    ws = workspace(
        ball_by_ball=deliveries({"runs_batter": 4}),
        match_people=PEOPLE,
        identity_decisions=make_split_decisions(8),
    )
    updates_df = facts.rebuild_after_identity_splits(ws).reports["updates"]()
    assert dict(collect_sorted_rows(updates_df)) == {
        "inserted": 1,
        "changed": 0,
        "removed": 1,
    }
    assert facts.rebuild_after_identity_splits(ws).rows.isEmpty()
    facts.rebuild_after_identity_splits(
        workspace(identity_decisions=make_split_decisions(2))
    )
    assert [
        collect_sorted_rows(version.rows)
        for version in ws.store.history("player_totals")
    ] == [
        [(2, 1, 4, 1)],
        [(2, 1, 0, 1), (8, 1, 4, 0)],
        [(1, 1, 4, 0), (2, 1, 0, 1)],
    ]
    assert versions(ws.store, facts.TOTALS_DELIVERIES_TABLE) == 1

    facts.rebuild_after_identity_splits(
        workspace(ball_by_ball=deliveries({"runs_batter": 4}, {"runs_batter": 6}))
    )
    assert collect_sorted_rows(ws.store.read("player_totals")) == [(2, 1, 10, 2)]


def test_ingestion_is_idempotent_and_quarantines_malformed_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The second document is deliberately truncated.
    for name, body in {
        "1.json": make_match_document(1, 2),
        "2.json": make_match_document(3)[:-9],
        "notes.txt": "{",
    }.items():
        (tmp_path / "in" / name).write_text(body)
    ws = Workspace(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for _ in range(2):
        ingestion.ingest_deliveries(ws)
    assert collect_sorted_rows(
        ws.store.read("document_deliveries"), "match_id", "seq"
    ) == [(1, 1), (1, 2)]
    assert collect_sorted_rows(
        ws.store.read(ingestion.QUARANTINE_TABLE), "file_name", "reason"
    ) == [("2.json", "malformed_json")]


def test_correction_upsert_deletes_stale_deliveries_and_is_idempotent(workspace):
    workspace(
        dim_match=[{"match_id": 1, "venue": "Old"}, {"match_id": 2, "venue": "Kept"}],
        ball_by_ball=deliveries({"match_id": 2}, {}, {}, {}, {"match_id": 4}),
    )
    # The document for match 2 is deliberately malformed.
    bodies = {
        "1.json": make_match_document(6, venue="New"),
        "2.json": "{",
        "3.json": make_match_document(1, 2),
        "4.json": "{}",
    }
    for sent_at in range(2):
        ws = workspace(
            landing_files=inbox(
                *((name, sent_at, body) for name, body in bodies.items())
            )
        )
        merging.upsert_match_corrections(ws)
        venues = collect_sorted_rows(ws.store.read("dim_match"), "match_id", "venue")
        assert venues == [(1, "New"), (2, "Kept"), (3, None), (4, None)]
        delivery_rows = collect_sorted_rows(
            ws.store.read("ball_by_ball"), "delivery_seq", "match_id", "runs_total"
        )
        assert delivery_rows == [(1, 2, 0), (2, 1, 6), (3, 3, 1), (4, 3, 2)]
    merging.upsert_match_corrections(ws)
    assert versions(ws.store, "ball_by_ball") == 1
    assert collect_sorted_rows(records.build_bowler_dot_balls(ws).rows) == [
        (1, "Bo", 0),
        (2, "Bo", 1),
        (3, "Bo", 0),
    ]


def test_rebuild_resumes_after_failure_and_restarts_when_files_change(
    workspace, monkeypatch
):
    ws = workspace(landing_files=inbox(("1.json", 0, make_match_document(4))))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(corrections, "person_bowling", fail)
        ingestion.rebuild_from_documents(ws)
    assert collect_sorted_rows(
        ingestion.rebuild_from_documents(ws).rows, "person_uuid", "runs"
    ) == [("u-ada", 4), ("u-bo", 0)]
    stage_tables = (
        "document_matches",
        "document_deliveries",
        "document_uuid_map",
        "person_batting",
        "person_bowling",
    )
    assert [versions(ws.store, table) for table in stage_tables] == [1] * len(
        stage_tables
    )

    corrected_result = ingestion.rebuild_from_documents(
        workspace(landing_files=inbox(("1.json", 1, make_match_document(4, 6))))
    )
    assert collect_sorted_rows(corrected_result.rows, "person_uuid", "runs") == [
        ("u-ada", 10),
        ("u-bo", 0),
    ]


def test_accepted_deliveries_partition_is_readable_downstream(spark, workspace):
    ws = workspace(
        ball_by_ball=deliveries({}, {"ball": 1, "bowler": " "}, {}),
        dim_match=[{"match_id": 1}],
    )
    result = quality.validate_deliveries(ws)
    assert collect_sorted_rows(result.reports["reasons"]()) == [
        ("missing_value", 1),
        ("repeated", 1),
    ]
    checked_version = ws.store.latest("checked_deliveries")
    quarantined_df = checked_version.rows.filter("verdict = 'quarantined'")
    assert collect_sorted_rows(quarantined_df, "delivery_seq", "bowler", "reasons") == [
        (2, " ", ["repeated", "missing_value"])
    ]
    paths = {"ball_by_ball": f"{ws.store.root}/checked_deliveries/verdict=accepted"}
    accepted_reader = TableReader(spark, Places((), paths))
    assert collect_sorted_rows(
        accepted_reader.read("ball_by_ball"), "delivery_seq"
    ) == [(1,), (3,)]


def test_one_to_one_join_rejects_duplicate_keys_including_null(spark):
    unique_df = spark.createDataFrame([(1,), (None,)], "id long")
    assert checks.join_one_to_one(unique_df, unique_df, ["id"]).count() == 2
    with pytest.raises(CheckFailed, match="repeated keys in right"):
        checks.join_one_to_one(
            unique_df, unique_df.union(unique_df.filter("id IS NULL")), ["id"]
        )


def test_quality_checks_reject_invalid_tables_and_accept_valid_ones(awkward, workspace):
    assert "repeated natural keys" in quality.check_natural_keys(awkward).refusals[0]
    assert "protected values" in quality.check_protected_columns(awkward).refusals[0]
    valid_ws = workspace(
        dim_player=[{"player_id": 1, "country": ""}],
        enrichment_preview=[{"player_id": 1}],
    )
    assert not quality.check_protected_columns(valid_ws).refusals


def test_precheck_reports_missing_inputs_and_writes_nothing(workspace, tmp_path):
    split_decisions = [
        {"source_order": 1, "action": "CREATE_NEW_ID", "new_player_id": 2}
    ]
    ws = workspace(
        dim_player=[{"player_id": 1}] * 2,
        match_people=PEOPLE,
        identity_decisions=split_decisions,
        dim_match=[],
    )
    result = identity.identity_rebuild_precheck(ws)
    assert result.refusals == ["missing input: ball_by_ball"]
    assert collect_sorted_rows(result.reports["inputs"]())[:2] == [
        ("ball_by_ball", False, 0, 0),
        ("dim_match", True, 0, 10),
    ]
    assert collect_sorted_rows(result.reports["repeated_player_ids"]()) == [(1, 2)]
    assert collect_sorted_rows(result.reports["split_ids_in_use"]()) == [(2, 1)]
    assert not (tmp_path / "out").exists()


def test_each_candidate_is_in_one_queue_sorted_by_player_and_score(awkward):
    candidates_df = identity.resolve_identity_candidates(awkward).rows
    queues = [
        read_csv_rows(awkward.store, f"identity_{queue}_queue")
        for queue in ("safe", "review")
    ]
    assert sum(map(len, queues)) == candidates_df.count()
    assert [{row["action"] for row in queue} for queue in queues] == [
        {"CANDIDATE_ONLY"},
        {"MANUAL_REVIEW"},
    ]
    for queue in queues:
        sort_keys = [
            (int(row["player_id"]), -int(row["score"]), -int(row["match_count"]))
            for row in queue
        ]
        assert sort_keys == sorted(sort_keys)


def test_pending_and_unused_logos_are_listed(awkward):
    result = dashboard.build_team_logos(awkward)
    assert {"Greens", "Old Golds"} <= {
        row["team"] for row in read_csv_rows(awkward.store, "team_logos_pending")
    }
    assert collect_sorted_rows(result.reports["unused_logo_files"]()) == [("x.webp",)]


def test_published_model_matches_reference_sql(awkward, awkward_folder):
    manifest = model.publish_model(awkward, max_rows_per_file=50).rows.collect()
    assert len(manifest) == 19
    for table, row_count, column_count, file_count in manifest:
        published = read_release(awkward.store, model.MODEL_NAME, table).toArrow()
        reference_sql = (
            f"FROM {table}" if table.startswith("dim_") else load_query_sql(table)
        )
        assert_matches_sql(published, awkward_folder, reference_sql)
        assert (
            row_count,
            column_count,
        ) == published.shape and file_count >= row_count / 50


def test_publish_model_reports_all_missing_inputs(workspace):
    with pytest.raises(MissingInputError, match="ball_by_ball.*dim_player"):
        model.publish_model(workspace(dim_match=[], match_people=[]))


def test_interrupted_release_is_not_visible_and_rerun_completes_it(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    publish_release(
        store, "model", {"a": lambda: spark.range(1), "b": lambda: spark.range(1)}
    )
    with pytest.raises(ConnectionError):
        publish_release(store, "model", {"a": lambda: spark.range(2), "b": fail})
    assert read_release(store, "model", "a").count() == 1
    manifest_df = publish_release(
        store, "model", {"a": lambda: spark.range(2), "b": lambda: spark.range(0)}
    )
    assert collect_sorted_rows(manifest_df, "table_name", "row_count") == [
        ("a", 2),
        ("b", 0),
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        ({}, [(1, "Blues", 2), (1, "Reds", 1), (2, "Reds", 4)]),
        ({"player_ids": [2]}, [(2, "Reds", 4)]),
        ({"team_names": ["Blues"], "match_ids": [1, 2]}, [(1, "Blues", 2)]),
        (
            {"formats": ["T20"], "seasons": ["2016"], "tournaments": ["Miners' Cup"]},
            [(1, "Reds", 1), (2, "Reds", 4)],
        ),
        ({"formats": []}, []),
    ],
)
def test_selection_supports_any_filter_combination(workspace, selection, expected):
    blues_delivery = {"match_id": 2, "batting_team": "Blues", "runs_batter": 2}
    ws = workspace(
        ball_by_ball=deliveries(
            {"runs_batter": 1}, {"batter": "Bo", "runs_batter": 4}, blues_delivery
        ),
        match_people=[*PEOPLE, {**PEOPLE[0], "match_id": 2}],
        dim_match=[
            {
                "match_id": 1,
                "format": "T20",
                "season": "2016",
                "event_name": "Miners' Cup",
            }
        ],
    )
    assert (
        collect_sorted_rows(
            dashboard.answer_selection(ws, **selection).rows,
            "player_id",
            "team",
            "runs",
        )
        == expected
    )
