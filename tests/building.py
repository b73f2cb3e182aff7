"""Helpers for building small input tables. All people, teams and matches in the tests are fictional."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from scorebook.plans.workspace import Workspace
from scorebook.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLE_SCHEMAS[table].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table}.parquet")
    return folder


def read_table(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def deliveries(*overrides: dict) -> list[dict]:
    """Build one delivery row per dict of overrides, defaulting to dot balls from Bo to Ada, six per over."""
    rows = []
    for index, override in enumerate(overrides):
        ball = {
            "delivery_seq": index + 1,
            "match_id": 1,
            "innings_no": 1,
            "over_no": index // 6,
            "ball": index % 6 + 1,
            "batting_team": "Reds",
            "batter": "Ada",
            "non_striker": "Cy",
            "bowler": "Bo",
            "runs_batter": 0,
            "runs_extras": 0,
            "wicket": 0,
            **override,
        }
        rows.append(
            {
                "runs_total": (ball["runs_batter"] or 0) + (ball["runs_extras"] or 0),
                **ball,
            }
        )
    return rows


def make_match_document(*runs: int, **info) -> str:
    """Build a JSON match document with one over in which Ada scores ``runs`` off Bo."""
    balls = [
        {
            "batter": "Ada",
            "bowler": "Bo",
            "runs": {"batter": run, "extras": 0, "total": run},
        }
        for run in runs
    ]
    info = {
        "match_type": "T20",
        "registry": {"people": {"Ada": "u-ada", "Bo": "u-bo"}},
        **info,
    }
    innings = [{"team": "Reds", "overs": [{"over": 0, "deliveries": balls}]}]
    return json.dumps({"info": info, "innings": innings}, indent=1)


def inbox(*files: tuple[str, int, str]) -> list[dict]:
    """Build ``landing_files`` rows from (file name, modification hour, body) tuples."""
    return [
        {
            "file_no": file_no,
            "file_name": name,
            "modified_at": timestamp_at_hour(modified_hour),
            "body": body,
        }
        for file_no, (name, modified_hour, body) in enumerate(files, start=1)
    ]


def write_inbox_file(workspace: Workspace, name: str, mtime: int, body: str) -> None:
    """Write a raw file to the inbox and set its modification time to ``mtime``, in epoch seconds."""
    path = Path(workspace.received.places.folders[0], "landing_files", name)
    path.parent.mkdir(exist_ok=True)
    path.write_text(body)
    os.utime(path, (mtime, mtime))
