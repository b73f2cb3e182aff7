"""Tests for streaming tournament standings from raw files or a landing table, in any arrival order."""

import pyarrow.parquet as pq
import pytest

from scorebook.plans.workspace import Workspace
from scorebook.queries.definitions import load_query_sql
from scorebook.sources import documents
from scorebook.sources.store import TableStore
from scorebook.streaming import jobs, standings
from scorebook.streaming.jobs import stream_tournament_leaders
from scorebook.streaming.live_table import LiveTable
from tests.building import (
    make_arrow_table,
    make_match_document,
    read_table,
    collect_sorted_rows,
    write_inbox_file,
)
from tests.comparison import assert_matches_sql


def table(ws: Workspace, **options) -> list[tuple]:
    return collect_sorted_rows(
        stream_tournament_leaders(ws, **options).rows,
        "event_name",
        "person_uuid",
        "runs",
        "run_rank",
    )


def test_overwriting_file_retracts_its_previous_contributions(watching, monkeypatch):
    assert table(watching) == []
    other_registry = {"people": {"Ada": "u-eve"}}
    write_inbox_file(
        watching, "1.json", 100, make_match_document(4, event={"name": "Cup"})
    )
    write_inbox_file(
        watching,
        "50% sent [é]/2.json",
        100,
        make_match_document(4, event={"name": "Cup"}, registry=other_registry),
    )
    write_inbox_file(watching, "3.json", 100, "")
    tied_standings = [
        ("Cup", "u-ada", 4, 1),
        ("Cup", "u-bo", 0, 3),
        ("Cup", "u-eve", 4, 1),
    ]
    assert table(watching, max_files_per_batch=2) == tied_standings

    # One file is overwritten with the same mtime, one is a stale version, and one is deliberately malformed.
    write_inbox_file(watching, "1.json", 100, make_match_document(6, 1))
    write_inbox_file(watching, "late/2.json", 50, make_match_document(1))
    write_inbox_file(watching, "broken/2.json", 200, "{")
    validated_batches = []
    monkeypatch.setattr(
        documents,
        "judge",
        lambda files_df, validate=documents.judge: validated_batches.append(files_df)
        or validate(files_df),
    )
    expected = [(None, "u-ada", 7, 1), (None, "u-bo", 0, 2), ("Cup", "u-eve", 4, 1)]
    assert table(watching) == table(watching) == expected
    assert [
        collect_sorted_rows(files_df, "file_no") for files_df in validated_batches
    ] == [[(4,), (5,), (6,)]]
    quarantined_df = LiveTable(watching.store, "tournament_quarantine").read()
    assert collect_sorted_rows(quarantined_df, "file_name", "reason") == [
        ("2.json", "malformed_json"),
        ("3.json", "empty"),
    ]


def test_polling_ingests_new_files(watching, monkeypatch):
    pending_documents = [make_match_document(4)]

    def fake_sleep(seconds: int) -> None:
        if not pending_documents:
            raise KeyboardInterrupt
        write_inbox_file(watching, "1.json", 100, pending_documents.pop())

    monkeypatch.setattr(jobs, "sleep", fake_sleep)
    with pytest.raises(KeyboardInterrupt):
        stream_tournament_leaders(watching, every_seconds=5)
    leaders_df = TableStore(watching.spark, f"{watching.store.root}/live").read(
        standings.LEADERS_TABLE
    )
    assert collect_sorted_rows(leaders_df, "person_uuid", "runs") == [
        ("u-ada", 4),
        ("u-bo", 0),
    ]


def test_standings_match_sql_after_out_of_order_batches_and_restart(
    watching, awkward_folder, tmp_path, monkeypatch
):
    def publish_with_injected_failure(
        self, version, publish=TableStore.publish, **labels
    ):
        if f"{standings.LAST_UPDATE_TABLE}/v000002" in version.path:
            raise ConnectionError("stopped for the test")
        return publish(self, version, **labels)

    files = read_table(awkward_folder, "landing_files")
    for index, batch in enumerate((files[60:], files[:30], files[25:65])):
        pq.write_table(
            make_arrow_table("landing_files", batch),
            tmp_path / "in" / "landing_files" / f"{index}.parquet",
        )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(TableStore, "publish", publish_with_injected_failure)
        stream_tournament_leaders(watching, max_files_per_batch=1)
    leaders_df = stream_tournament_leaders(watching, max_files_per_batch=1).rows
    assert_matches_sql(
        leaders_df.toArrow(),
        awkward_folder,
        load_query_sql("stream_tournament_leaders"),
    )
