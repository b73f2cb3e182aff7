"""Tests that compare incremental mart updates from changed matches with a full rebuild."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scorebook.errors import CheckFailed
from scorebook.operators.marts import MART_KEYS, find_drifted_rows
from scorebook.plans import facts, merging
from scorebook.plans.marts import (
    MART_CHANGES_TABLE,
    MART_SOURCES_TABLE,
    build_marts,
    reconcile_marts,
    update_marts_incrementally,
)
from scorebook.queries.definitions import load_query_sql
from scorebook.session import side_by_side
from scorebook.sources.shelves import MATCH_ID_RANGE_SIZE
from tests.awkward_tables import generate_dirty_tables
from tests.building import (
    deliveries,
    make_match_document,
    inbox,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql, create_duckdb_connection
from tests.test_jobs import versions

DISTANT_MATCH_ID = 5 * MATCH_ID_RANGE_SIZE
PER_MATCH_TABLES = (
    "fact_batting",
    "fact_bowling",
    "player_match_batting",
    "player_match_bowling",
    "match_summary",
)
INCREMENTAL_TABLES = (
    *PER_MATCH_TABLES,
    "batting_form_trend",
    "bowling_form_trend",
    *MART_KEYS,
)


def build_expected_merged_tables(folder: Path) -> Path:
    """Write the match, delivery and people tables with all documents and decisions applied, and return their folder."""
    upsert_clause = f"ANTI JOIN ({load_query_sql('ingest_matches')}) USING (match_id) UNION ALL BY NAME"
    ingest_deliveries_sql = load_query_sql("ingest_deliveries")
    queries = {
        "dim_match": f"FROM dim_match {upsert_clause} FROM ({load_query_sql('ingest_matches')})",
        "ball_by_ball": f"FROM ball_by_ball {upsert_clause} SELECT *, seq AS delivery_seq FROM ({ingest_deliveries_sql})",
        "match_people": load_query_sql("update_identity_map"),
    }
    (folder / "merged").mkdir()
    with create_duckdb_connection(folder) as connection:
        for table, query in queries.items():
            connection.sql(query).write_parquet(
                str(folder / "merged" / f"{table}.parquet")
            )
    return folder / "merged"


def test_marts_match_full_rebuild_despite_unordered_batches_failure_and_other_jobs(
    spark, workspace, tmp_path, monkeypatch
):
    tables = generate_dirty_tables(seed=11)
    files = tables["landing_files"]
    decisions = tables["identity_decisions"]
    incorrect_decisions = [
        {
            "source_order": 999,
            "person_uuid": "u0",
            "action": "USE_CANONICAL_ID",
            "new_player_id": 7000,
        }
    ]
    initial_space = workspace(
        **tables
        | {
            "landing_files": files[45:],
            "identity_decisions": decisions[:20] + incorrect_decisions,
        }
    )
    update_marts_incrementally(initial_space)

    # This update fails with only some tables published. Its documents are then removed from the landing files.
    def publish_or_fail(version, publish=initial_space.store.publish, **labels):
        if "/team_summary/" in version.path:
            raise ConnectionError
        return publish(version, **labels)

    failing_space = workspace(landing_files=files[20:45])
    monkeypatch.setattr(failing_space.store, "publish", publish_or_fail)
    with pytest.raises(ConnectionError):
        update_marts_incrementally(failing_space)

    final_space = workspace(landing_files=files[:20], identity_decisions=decisions)
    merging.upsert_match_corrections(final_space, skip_linking=True)
    changes_df = update_marts_incrementally(final_space).rows
    assert {action for (action,) in collect_sorted_rows(changes_df, "action")} == {
        "insert",
        "update",
        "delete",
    }

    merged_folder = build_expected_merged_tables(
        write_tables(tmp_path / "all", **tables)
    )
    stored_tables = side_by_side(
        spark, *(final_space.store.read(table).toArrow for table in INCREMENTAL_TABLES)
    )
    for table, rows in zip(INCREMENTAL_TABLES, stored_tables):
        assert_matches_sql(rows, merged_folder, load_query_sql(table))
    assert not reconcile_marts(final_space).refusals


@pytest.fixture
def two_shelves(workspace):
    """Workspace factory: Ada scores 4 off Bo in match 1, and two other players have a match in another partition."""
    people = [
        (1, "Ada", 1),
        (1, "Bo", 2),
        (DISTANT_MATCH_ID, "Cy", DISTANT_MATCH_ID),
        (DISTANT_MATCH_ID, "Di", DISTANT_MATCH_ID + 1),
    ]
    return partial(
        workspace,
        ball_by_ball=deliveries(
            {"runs_batter": 4},
            {"match_id": DISTANT_MATCH_ID, "batter": "Cy", "bowler": "Di"},
        ),
        dim_match=[
            {"match_id": 1, "venue": "Oval"},
            {"match_id": DISTANT_MATCH_ID, "venue": "Green"},
        ],
        match_people=[
            {
                "match_id": match_id,
                "short_name": name,
                "person_uuid": f"u-{name.lower()}",
                "final_player_id": player_id,
            }
            for match_id, name, player_id in people
        ],
        dim_player=[],
        identity_decisions=[],
        landing_files=[],
    )


def test_update_reads_only_partitions_of_affected_matches_and_players(
    two_shelves, workspace
):
    space = two_shelves()
    assert (
        update_marts_incrementally(space).rows.isEmpty()
        and versions(space.store, "player_summary") == 1
    )
    # Corrupt the files of the unaffected match and its players so that any read of them fails.
    # Only the links must be compared across all matches, since an identity decision can affect any match.
    partition_files = Path(space.store.root).glob("*/*/shelf=5/*.parquet")
    original_contents = {
        file: file.read_bytes()
        for file in partition_files
        if MART_SOURCES_TABLE not in file.parts
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))

    corrected_space = workspace(
        landing_files=inbox(("1.json", 0, make_match_document(6, 1, venue="Park")))
    )
    changes_df = update_marts_incrementally(corrected_space).rows.filter(
        "mart IN ('player_summary', 'venue_summary')"
    )
    assert len(original_contents) > 15 and collect_sorted_rows(
        changes_df, "key_1", "action", "runs", "runs_change"
    ) == [
        ("1", "update", 7, 3),
        ("2", "update", 0, 0),
        ("Oval", "delete", 0, -4),
        ("Park", "insert", 7, 7),
    ]
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_sorted_rows(
        space.store.read("fact_batting"), "player_id", "runs"
    ) == [(1, 7), (DISTANT_MATCH_ID, 0)]

    # A table overwritten by another job is resynchronized even though no match has changed.
    facts.add_bowling_extras_breakdown(corrected_space)
    assert update_marts_incrementally(corrected_space).rows.isEmpty()
    bowling_df = space.store.read("player_match_bowling")
    assert len(bowling_df.columns) == 11 and collect_sorted_rows(
        bowling_df, "player_id", "runs_conceded"
    ) == [(2, 7), (DISTANT_MATCH_ID + 1, 0)]


def test_drift_detection_classifies_all_drift_types_and_is_null_safe(spark):
    schema = "venue string, matches long, run_rate double"
    stored = [
        ("same", 1, None),
        (None, 1, None),
        ("extra", 1, 1.0),
        ("twice", 1, 1.0),
        ("twice", 1, 1.0),
    ]
    expected = [("same", 1, None), (None, 2, 6.0), ("lost", 1, 1.0), ("twice", 1, 1.0)]
    drift_df = find_drifted_rows(
        spark.createDataFrame(stored, schema),
        spark.createDataFrame(expected, schema),
        ["venue"],
    )
    assert collect_sorted_rows(drift_df) == [
        (None, "different", "matches,run_rate"),
        ("extra", "surplus", None),
        ("lost", "missing", None),
        ("twice", "repeated", None),
    ]


def test_drift_fails_reconciliation_and_repair_rewrites_only_affected_partitions(
    two_shelves, workspace
):
    space = two_shelves()
    build_marts(space)

    def inject_duplicates(table: str, partition_id: int, runs: int) -> None:
        """Corrupt the table by adding a file that duplicates a partition's rows with a different `runs` value."""
        (file,) = Path(space.store.root, table).glob(
            f"*/shelf={partition_id}/*.parquet"
        )
        rows = pq.ParquetFile(file).read()
        corrupted_rows = rows.set_column(
            rows.column_names.index("runs"), "runs", pa.array([runs] * rows.num_rows)
        )
        pq.write_table(corrupted_rows, file.with_name("copy.parquet"))

    inject_duplicates("player_summary", 5, 99)
    inject_duplicates("format_summary", 0, 99)
    expected_drift = [
        ("format_summary", '{"format":null}'),
        *(
            ("player_summary", f'{{"player_id":{DISTANT_MATCH_ID + n}}}')
            for n in (0, 1)
        ),
    ]
    result = reconcile_marts(space)
    assert (
        collect_sorted_rows(result.rows, "mart", "key") == expected_drift
        and result.refusals
        and versions(space.store, MART_CHANGES_TABLE) == 1
    )

    assert not reconcile_marts(space, repair=True).refusals
    assert space.store.latest("player_summary").labels["shelves"] == [
        "v000001/shelf=0",
        "v000002/shelf=5",
    ]
    assert space.store.latest("fact_batting").labels["shelves"] == [
        "v000001/shelf=0",
        "v000001/shelf=5",
    ]

    # The next incremental update starts from the repaired rows.
    update_marts_incrementally(
        workspace(landing_files=inbox(("1.json", 0, make_match_document(6, 1))))
    )
    career_runs = collect_sorted_rows(
        space.store.read("player_summary"), "player_id", "runs"
    )
    assert (
        career_runs
        == [(1, 7), (2, 0), (DISTANT_MATCH_ID, 0), (DISTANT_MATCH_ID + 1, 0)]
        and not reconcile_marts(space).refusals
    )


def test_duplicate_match_id_blocks_mart_publication(two_shelves):
    space = two_shelves(dim_match=[{"match_id": 1}] * 2)
    with pytest.raises(CheckFailed, match="repeated keys in dim_match"):
        build_marts(space)
    assert (
        space.store.latest(MART_CHANGES_TABLE) is None
        and space.store.latest("player_summary") is None
    )
