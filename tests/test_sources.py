"""Tests for the table, document, export and directory readers, and the versioned table store."""

import csv
import io
import json
import os
import re
from datetime import date
from random import Random

import pytest

from scorebook.errors import MissingInputError
from scorebook.queries import ingestion
from scorebook.sources import documents, exports
from scorebook.sources.formats import write_files
from scorebook.sources.inbox import read_images, read_inbox
from scorebook.sources.store import TableStore
from scorebook.sources.tables import Places, TableReader
from tests.building import (
    make_match_document,
    inbox,
    read_table,
    collect_sorted_rows,
    write_inbox_file,
)
from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a\xa0",
    'a,"b"',
    '"',
    '""',
    "\\",
    'a\\"',
    "a\nb",
    "a\r\nb",
    "#é",
    "NA",
    "\ufeffx",
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (text, n, n / 7, date(2020, 2, 29), n % 2 == 0, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 6], "a string, b long, c double, d date, e boolean, f string"
    )
    TableStore(spark, str(tmp_path)).write("things", df, "csv")
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read("things")
    ) == collect_sorted_rows(df)


def test_readers_see_only_published_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        store.read("numbers")
    store.write("numbers", spark.range(1), step="first")
    store.stage("numbers", spark.range(2))
    assert store.read("numbers").count() == 1

    store.write("numbers", store.read("numbers").union(spark.range(2)))
    assert [version.rows.count() for version in store.history("numbers")] == [3, 1]
    assert store.latest("numbers", step="first").rows.count() == 1


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    csv_text = '\ufeffVenue,Match_Date,notes,MATCH_ID\r\n"The ""Green"", Hill",2020-02-30,x,7.0\r\n, 2020-02-29,y,NA\r\n'
    (tmp_path / "dim_match.csv").write_text(csv_text, encoding="utf-8")
    reader = TableReader(spark, str(tmp_path))
    matches_df = reader.read("dim_match", ["match_id", "match_date", "venue"])
    assert collect_sorted_rows(matches_df) == [
        (None, date(2020, 2, 29), None),
        (7, None, 'The "Green", Hill'),
    ]
    with pytest.raises(
        MissingInputError, match="dim_match lacks the columns format, city"
    ):
        reader.read("dim_match", ["match_id", "format", "city"])


def test_splittable_csv_is_read_in_multiple_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    csv_path = tmp_path / "dim_match.csv"
    csv_path.write_text(
        "\ufeffmatch_id,venue\r\n"
        + "".join(f'{n},"The ""Green"", {n}"\r\n' for n in range(999)),
        "utf-8",
    )
    unsplit_reader, split_reader = (
        TableReader(spark, Places((str(tmp_path),), splittable=names))
        for names in ((), ["dim_match"])
    )
    assert collect_sorted_rows(split_reader.read("dim_match")) == collect_sorted_rows(
        unsplit_reader.read("dim_match")
    )
    assert (
        split_reader.read("dim_match")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )

    # The second record deliberately spans two lines.
    csv_path.write_text('match_id,venue\n1,Oval\n2,"two\nlines"\n')
    assert unsplit_reader.read("dim_match").count() == 2
    with pytest.raises(Exception, match="MALFORMED"):
        split_reader.read("dim_match", ["venue"]).filter("venue = 'Oval'").count()


def test_delivery_seq_defaults_to_file_path_then_line_order(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "ball_by_ball").mkdir()
    for name, match_ids in {
        "a": range(3),
        "b": range(3, 400),
        "c": range(400, 450),
    }.items():
        lines = "".join(f"{match_id},1,Ada,Bo\n" for match_id in match_ids)
        (tmp_path / "ball_by_ball" / f"{name}.csv").write_text(
            f"gameid,inning,striker,bowler\n{lines}"
        )
    raw_df = TableReader(
        spark, Places((str(tmp_path),), splittable=["ball_by_ball"])
    ).read_as_stored("ball_by_ball")
    sorted_rows = collect_sorted_rows(
        exports.conform_deliveries(raw_df), "delivery_seq", "match_id"
    )
    assert [match_id for _, match_id in sorted_rows] == list(range(450))


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_reads_partitioned_table(spark, frame, tmp_path, format):
    matches_df = frame(
        "dim_match", [{"match_id": 1, "format": "T20", "season": "2016/17"}]
    )
    write_files(
        matches_df,
        str(tmp_path / "dim_match"),
        format,
        partition_by=["format", "season"],
    )
    assert collect_sorted_rows(
        TableReader(spark, str(tmp_path)).read("dim_match")
    ) == collect_sorted_rows(matches_df)


def test_reads_latest_stored_version_as_job_input(spark, frame, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for match_id in (1, 2):
        store.write("document_matches", frame("dim_match", [{"match_id": match_id}]))
    reader = TableReader(
        spark, Places((), {"dim_match": str(tmp_path / "document_matches")})
    )
    assert collect_sorted_rows(reader.read("dim_match"), "match_id") == [(2,)]


def test_only_strict_json_objects_are_valid_documents(frame):
    # These bodies are deliberately invalid.
    reason_by_body = {
        " \n": "empty",
        "[{}]": "not_an_object",
        "null": "not_an_object",
        '{"a": 1': "malformed_json",
        "{} {}": "malformed_json",
        "{}, {}": "malformed_json",
        "{}]": "malformed_json",
        "{},null]": "malformed_json",
        '{},{"_seal":"0"}]': "malformed_json",
        "{'a': 1}": "malformed_json",
        '{"a": NaN}': "malformed_json",
        '{"a": [1,]}': "malformed_json",
    }
    files_df = frame(
        "landing_files",
        inbox(
            *(("1.json", 0, body) for body in [*reason_by_body, ' {"a": 1, "a": 2}\n'])
        ),
    )
    assert (
        dict(
            collect_sorted_rows(
                documents.get_malformed_files(documents.judge(files_df)),
                "body",
                "reason",
            )
        )
        == reason_by_body
    )


def test_fuzzed_document_validation_matches_stdlib_json(frame):
    rng = Random(1)
    valid_json = '{"a":[1,-2.5e3,{"b":null,"c":"x\\n\\u00e9"}],"info":{"teams":["p"],"season":20}}'

    def mutate_json() -> str:
        offset = rng.randrange(len(valid_json) + 1)
        return (
            valid_json[:offset]
            + rng.choice(["", *'{}[],:"\\ 0-.e/\t\n\xa0', "null"])
            + valid_json[offset + rng.randrange(3) :]
        )

    def is_json_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    files = inbox(*(("1.json", 0, mutate_json()) for _ in range(5000)))
    parsed_df = documents.parse_all_versions(frame("landing_files", files))
    assert collect_sorted_rows(parsed_df, "file_no") == [
        (file["file_no"],) for file in files if is_json_object(file["body"])
    ]


def test_field_type_mismatch_does_not_drop_document(frame):
    files_df = frame(
        "landing_files",
        inbox(
            (
                "1.json",
                0,
                make_match_document(4, 6, teams="Reds", event=3, venue="Oval"),
            )
        ),
    )
    latest_df = documents.get_latest_documents(files_df)
    assert collect_sorted_rows(
        documents.matches(latest_df), "team1", "event_name", "venue"
    ) == [(None, None, "Oval")]
    assert collect_sorted_rows(
        documents.deliveries(latest_df), "seq", "runs_batter"
    ) == [(1, 4), (2, 6)]


@pytest.mark.parametrize("max_broadcast", [10, 10_000])
def test_get_latest_documents_does_not_shuffle_file_bodies(
    workspace, configure, monkeypatch, max_broadcast
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_MATCHES", max_broadcast)
    # The last two files are a stale version and a deliberately malformed one.
    valid_files = [(f"{match_id}.json", 5, "{}") for match_id in range(3000)]
    files_df = read_inbox(
        workspace(
            landing_files=inbox(*valid_files, ("7.json", 1, "{}"), ("8.json", 9, "{"))
        ).inputs
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    latest_df = documents.get_latest_documents(files_df, "info")
    assert collect_sorted_rows(latest_df, "match_id", "file_no") == [
        (match_id, match_id + 1) for match_id in range(3000)
    ]
    assert (
        "hashpartitioning(file_no"
        not in latest_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_files_are_looked_up_in_batches(watching, monkeypatch):
    monkeypatch.setattr("scorebook.sources.inbox.DESCRIBED_AT_ONCE", 2)
    for match_id in range(1, 7):
        write_inbox_file(
            watching, f"{match_id}.json", 100 - match_id, "{}" if match_id == 3 else ""
        )
    expected = [
        (7 - match_id, f"{match_id}.json", "{}" if match_id == 3 else "")
        for match_id in range(6, 0, -1)
    ]
    assert (
        collect_sorted_rows(read_inbox(watching.inputs), "file_no", "file_name", "body")
        == expected
    )


def reference_conformed_rows(file: dict) -> list[tuple]:
    reader = csv.reader(io.StringIO(file["body"].removeprefix("\ufeff"), newline=""))
    header, *records = [record for record in reader if record] or [[]]
    header = [column.lower() for column in header]
    column_indices = {
        name: next((header.index(alias) for alias in aliases if alias in header), None)
        for name, aliases in exports.HEADER_ALIASES.items()
    }
    if any(
        all(column_indices[name] is None for name in names)
        for names in exports.REQUIRED_COLUMNS.values()
    ):
        return []

    def parse_field(record: list[str], name: str):
        text = (
            record[column_indices[name]].strip()
            if column_indices[name] is not None and column_indices[name] < len(record)
            else ""
        )
        if exports.EXPORT_SCHEMA[name] == "string":
            return text or None
        int_match = re.fullmatch(r"([0-9]+)(\.0)?", text)
        upper_bound = 2**31 if exports.EXPORT_SCHEMA[name] == "int" else 2**63
        return (
            int(int_match[1]) if int_match and int(int_match[1]) < upper_bound else None
        )

    return [
        (file["file_no"], n, *(parse_field(record, name) for name in column_indices))
        for n, record in enumerate(records, 1)
    ]


def test_export_parsing_matches_stdlib_csv(spark, data_folder, awkward_folder):
    for folder in (awkward_folder, data_folder / "sf0.01"):
        files = [
            file
            for file in read_table(folder, "landing_files")
            if file["file_name"].endswith(".csv")
        ]
        expected = [row for file in files for row in reference_conformed_rows(file)]
        assert expected
        assert_same_rows(
            collect_sorted_rows(ingestion.conform_delivery_exports(spark, str(folder))),
            expected,
        )


def test_fuzzed_export_parsing_matches_stdlib_csv(frame):
    rng = Random(1)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "1", " ", ".0"]
    bodies = (
        "batter,bowler,match_id,innings\n" + "".join(rng.choices(tokens, k=n % 14))
        for n in range(5000)
    )
    files = inbox(*(("x.csv", 0, body) for body in bodies))
    conformed_df = exports.parse_export_deliveries(frame("landing_files", files))
    assert collect_sorted_rows(conformed_df) == [
        row for file in files for row in reference_conformed_rows(file)
    ]


def test_long_quoted_field_is_parsed_as_single_value(frame):
    name = 'a, ""b""\n' * 20_000
    files_df = frame(
        "landing_files",
        inbox(("x.csv", 0, f'match_id,innings,batter,bowler\n1,1,"{name}",Bo')),
    )
    expected = [(name.replace('""', '"').strip(), "Bo")]
    assert (
        collect_sorted_rows(
            exports.parse_export_deliveries(files_df), "batter", "bowler"
        )
        == expected
    )


def test_rejected_exports_report_missing_columns(frame):
    valid_file = ("c.csv", 0, "matchid,inning,striker,bowler")
    files = inbox(("a.csv", 0, "GameID,batter_id\n1,2"), ("b.csv", 0, ""), valid_file)
    rejected_df = exports.get_rejected_exports(frame("landing_files", files))
    assert collect_sorted_rows(rejected_df) == [
        (1, "a.csv", "innings, bowler"),
        (2, "b.csv", "match, innings, batter, bowler"),
    ]


def test_inbox_directory_files_are_numbered_by_modification_time(spark, tmp_path):
    (tmp_path / "resent").mkdir()
    (tmp_path / "archive.zip").write_bytes(b"\xff")
    for mtime, name in enumerate(
        ["9.json", "scorer export é.csv", "resent/9.json"], start=1
    ):
        (tmp_path / name).write_text(f"bödy\n{mtime}", encoding="utf-8")
        os.utime(tmp_path / name, (mtime, mtime))
    assert collect_sorted_rows(
        read_inbox(TableReader(spark, str(tmp_path))), "file_no", "file_name", "body"
    ) == [
        (1, "9.json", "bödy\n1"),
        (2, "scorer export é.csv", "bödy\n2"),
        (3, "9.json", "bödy\n3"),
    ]


def test_reads_image_directories_as_table(spark, tmp_path):
    images = [
        ("50% Fjörd & Co+.png", "team_logos", b"\x89\xff"),
        ("empty one.png", "team_logos", b""),
        ("no.png", "flags", b"n"),
    ]
    for name, folder, content in images:
        (tmp_path / "image_files" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "image_files" / folder / name).write_bytes(content)
    assert collect_sorted_rows(read_images(TableReader(spark, str(tmp_path)))) == images
