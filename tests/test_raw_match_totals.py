"""Tests for match totals streamed from a directory of raw files."""

import pytest

from scorebook.plans.workspace import Workspace
from scorebook.queries.definitions import load_query_sql
from scorebook.streaming.jobs import stream_match_documents
from scorebook.streaming.live_table import LiveTable
from tests.building import (
    make_match_document,
    read_table,
    collect_sorted_rows,
    write_inbox_file,
    write_tables,
)
from tests.comparison import assert_matches_sql


def totals(ws: Workspace, **options) -> list[tuple]:
    return collect_sorted_rows(
        stream_match_documents(ws, **options).rows,
        "match_id",
        "file_no",
        "versions",
        "runs",
    )


def test_overwritten_file_counts_as_new_version(watching):
    assert totals(watching) == []
    write_inbox_file(watching, "1.json", 100, make_match_document(4))
    write_inbox_file(watching, "2.json", 100, make_match_document(1))
    assert totals(watching) == [(1, 1, 1, 4), (2, 2, 1, 1)]

    # An old version arrives late, and the last micro-batch contains only a deliberately malformed file.
    write_inbox_file(watching, "late/2.json", 50, make_match_document(6))
    write_inbox_file(watching, "1.json", 100, make_match_document(6, 6))
    write_inbox_file(watching, "2.json", 200, "{")
    assert (
        totals(watching, max_files_per_batch=2)
        == totals(watching)
        == [(1, 4, 2, 12), (2, 2, 2, 1)]
    )
    quarantined_df = LiveTable(watching.store, "match_quarantine").read()
    assert collect_sorted_rows(quarantined_df, "file_name", "reason") == [
        ("2.json", "malformed_json")
    ]


def test_file_is_counted_exactly_once_when_older_file_arrives_before_restart(
    watching, monkeypatch
):
    def fail_on_match_files_upsert(
        self, changes, batch_id, original_upsert=LiveTable.upsert
    ):
        if self.name == "match_files":
            raise ConnectionError("stopped for the test")
        original_upsert(self, changes, batch_id)

    write_inbox_file(watching, "1.json", 100, make_match_document(4))
    write_inbox_file(watching, "2.json", 101, make_match_document(2))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LiveTable, "upsert", fail_on_match_files_upsert)
        stream_match_documents(watching, max_files_per_batch=1)
    write_inbox_file(watching, "late/1.json", 50, make_match_document(6))
    assert totals(watching) == [(1, 1, 2, 4), (2, 2, 1, 2)]


def test_streamed_totals_match_reference_sql(watching, awkward_folder, tmp_path):
    sorted_files = sorted(
        read_table(awkward_folder, "landing_files"),
        key=lambda file: file["modified_at"],
    )
    files = [
        file
        for file in sorted_files
        if file["file_name"].endswith(".json") and file["file_name"][0].isalnum()
    ]
    for file_no, file in enumerate(files, start=1):
        file["file_no"] = file_no
        write_inbox_file(
            watching,
            f"{file_no:04d}/{file['file_name']}",
            int(file["modified_at"].timestamp()),
            file["body"],
        )
    table_dir = write_tables(tmp_path / "table", landing_files=files)
    streamed_df = stream_match_documents(
        watching, max_files_per_batch=len(files) // 2 + 1
    ).rows
    assert_matches_sql(
        streamed_df.toArrow(), table_dir, load_query_sql("stream_match_documents")
    )
