"""Tests that live tables converge to the same state regardless of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from scorebook.errors import MissingInputError
from scorebook.sources import documents, shelves
from scorebook.sources.store import TableStore
from scorebook.streaming import jobs, live_table
from scorebook.streaming.live_table import LiveTable
from tests.building import make_arrow_table, deliveries, read_table, collect_sorted_rows

STREAMING_JOBS = {
    "landing_files": jobs.stream_match_documents,
    "ball_by_ball": jobs.stream_innings_scoreboard,
    "provider_profiles": jobs.stream_provider_profiles,
}


def test_running_stream_ingests_new_files(spark, workspace, tmp_path):
    ws = workspace()
    source_dir = tmp_path / "in" / "provider_profiles"
    source_dir.mkdir()
    profiles_table = LiveTable(ws.store, "best_profiles")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(jobs.stream_provider_profiles, ws, every_seconds=1)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for source_order, role in enumerate(["Bowler", "nan"]):
                profile = {
                    "source_order": source_order,
                    "provider": "almanac",
                    "key_profile": "7.0",
                    "role": role,
                }
                # Spark ignores hidden files, so writing one and then renaming it prevents partial reads.
                pq.write_table(
                    make_arrow_table("provider_profiles", [profile]),
                    source_dir / ".arriving",
                )
                (source_dir / ".arriving").rename(
                    source_dir / f"{source_order}.parquet"
                )
                # Wait twice: the first call may return after a directory listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                assert collect_sorted_rows(
                    profiles_table.read(), "key_profile", "role", "fetches"
                ) == [("7", "Bowler", source_order + 1)]
        finally:
            query.stop()
        assert future.result().rows.count() == 1


def test_stream_with_missing_column_fails_to_start(workspace, tmp_path):
    ws = workspace()
    without_runs = make_arrow_table("ball_by_ball", deliveries({})).drop_columns(
        "runs_total"
    )
    pq.write_table(without_runs, tmp_path / "in" / "ball_by_ball.parquet")
    with pytest.raises(MissingInputError, match="runs_total"):
        jobs.stream_innings_scoreboard(ws)


def test_csv_stream_resolves_columns_by_header(workspace, tmp_path):
    ws = workspace()
    source_dir = tmp_path / "in" / "ball_by_ball"
    source_dir.mkdir()
    deliveries_table = make_arrow_table(
        "ball_by_ball", deliveries({"runs_batter": 4}, {"runs_batter": 6})
    )
    for index, expected_runs in enumerate((4, 10)):
        pyarrow.csv.write_csv(
            deliveries_table.slice(index, 1).select(
                deliveries_table.column_names[-3::-1]
            ),
            source_dir / f"{index}.csv",
        )
        assert collect_sorted_rows(jobs.stream_innings_scoreboard(ws).rows, "runs") == [
            (expected_runs,)
        ]


def test_scoreboard_file_count_stays_bounded_across_batches(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(shelves, "MAX_FOLDERS_PER_SHELF", 2)
    monkeypatch.setattr(live_table, "MAX_PARTS", 2)
    ws = workspace()
    source_dir = tmp_path / "in" / "ball_by_ball"
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source_dir.mkdir()
    for delivery in deliveries(*[{"runs_batter": 1}] * 9):
        pq.write_table(
            make_arrow_table("ball_by_ball", [delivery]),
            source_dir / f"{delivery['delivery_seq']}.parquet",
        )
    scratch_before = set(scratch_dir.iterdir())
    assert collect_sorted_rows(
        jobs.stream_innings_scoreboard(ws, max_files_per_batch=1).rows, "runs"
    ) == [(9,)]
    version_dirs = [
        list(Path(ws.store.root).glob(f"live/{name}/v*"))
        for name in ("scoreboard_balls", "innings_*")
    ]
    assert (
        len(version_dirs[0]) <= 2
        and len(version_dirs[1]) <= 5
        and set(scratch_dir.iterdir()) == scratch_before
    )


def test_batch_without_valid_deliveries_returns_empty_scoreboard(workspace):
    assert jobs.stream_innings_scoreboard(
        workspace(ball_by_ball=deliveries({"ball": None}))
    ).rows.isEmpty()


def test_stream_without_files_returns_empty_table(workspace, tmp_path):
    ws = workspace()
    (tmp_path / "in" / "provider_profiles").mkdir()
    profiles_df = jobs.stream_provider_profiles(ws).rows
    assert profiles_df.isEmpty() and profiles_df.columns[0] == "key_profile"


def test_compaction_preserves_table_contents(spark, tmp_path):
    table = LiveTable(TableStore(spark, str(tmp_path)), "numbers", ["id"], max_parts=2)
    for batch_id in range(4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS seen_in"
            ),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_latest_upsert_wins_after_batch_id_reset(spark, tmp_path):
    table = LiveTable(TableStore(spark, str(tmp_path)), "numbers", ["id"])
    for batch_id in (7, 0):
        table.upsert(
            spark.range(1).selectExpr("id", f"{batch_id} AS seen_in"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [(0, 0)]
