"""Streaming jobs.

Each job processes the available files and stops, or runs continuously if ``every_seconds`` is set.
Its checkpoint is stored next to its table, so the next run resumes where the previous one ended.
"""

from collections.abc import Callable, Sequence
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from scorebook.functions.scoring import BALL_KEY, INNINGS
from scorebook.operators.repeats import build_bloom_filter, split_by_bloom_filter
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize
from scorebook.sources import documents
from scorebook.sources.inbox import find_raw_folder
from scorebook.sources.schemas import PROFILE_ATTRIBUTES, TABLE_SCHEMAS, to_ddl
from scorebook.sources.shelves import MATCH_BUCKET_EXPR, append_to_buckets, read_buckets
from scorebook.sources.store import TableStore
from scorebook.streaming import aggregates, standings
from scorebook.streaming.folder_watch import process_new_files
from scorebook.streaming.live_table import LiveTable

BALL_STATE_TABLE = "scoreboard_balls"
DOCUMENT_STATE_TABLE = "match_document_scores"

_QUARANTINE_KEY = ("file_name", "modified_at", "body")


def stream_match_documents(
    workspace: Workspace,
    *,
    every_seconds: int | None = None,
    max_files_per_batch: int | None = None,
) -> JobResult:
    """Update each match's totals as documents and corrections arrive, and quarantine malformed files.

    The source is either the ``landing_files`` table or a folder of raw files, where a correction may
    overwrite the original file. Raw files are numbered in discovery order.
    """
    table = LiveTable(workspace.store, "match_totals", ["match_id"])
    quarantine_table = LiveTable(workspace.store, "match_quarantine", _QUARANTINE_KEY)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        _quarantine_malformed_files(documents.judge(files), quarantine_table, batch_id)
        summaries = materialize(aggregates.summarize_documents(files))
        versions = _append_and_read_state(
            summaries, table.store, DOCUMENT_STATE_TABLE, ["match_id"]
        )
        # Deduplicate, because a replayed batch is appended to the state table twice.
        table.upsert(aggregates.match_totals(versions.distinct()), batch_id)

    processed_files = LiveTable(workspace.store, "match_files", ["path"])
    if _watch_raw_files(
        workspace, processed_files, process_batch, every_seconds, max_files_per_batch
    ):
        empty_totals = aggregates.match_totals(
            aggregates.summarize_documents(_create_empty_landing_files(workspace))
        )
        return _build_job_result(workspace, table, empty_totals.schema)

    files = workspace.received.read_stream(
        "landing_files", max_files_per_batch=max_files_per_batch
    )
    totals = aggregates.match_totals(aggregates.summarize_documents(files))
    malformed_files = documents.get_malformed_files(documents.judge(files))
    quarantine_writer = malformed_files.writeStream.format("parquet").options(
        path=f"{table.folder}/quarantined_files",
        checkpointLocation=f"{table.folder}/quarantine_checkpoint",
    )
    _run_streams(
        every_seconds,
        _build_stream_writer(table, totals, table.upsert),
        quarantine_writer,
    )
    return _build_job_result(workspace, table, totals.schema)


def stream_provider_profiles(
    workspace: Workspace,
    *,
    every_seconds: int | None = None,
    max_files_per_batch: int | None = None,
) -> JobResult:
    """Maintain the best known profile per external ID as fetched profiles arrive."""
    fetched_profiles = workspace.received.read_stream(
        "provider_profiles", max_files_per_batch=max_files_per_batch
    )
    table = LiveTable(workspace.store, "best_profiles", ["key_profile"])
    profiles = aggregates.best_profiles(fetched_profiles, PROFILE_ATTRIBUTES)
    _run_streams(every_seconds, _build_stream_writer(table, profiles, table.upsert))
    return _build_job_result(workspace, table, profiles.schema)


def stream_innings_scoreboard(
    workspace: Workspace,
    *,
    every_seconds: int | None = None,
    max_files_per_batch: int | None = None,
) -> JobResult:
    """Maintain a live score for every innings, deduplicating resent balls.

    An earlier copy of any ball may arrive late, so all balls must be retained. They are stored in a
    partitioned Parquet table rather than in streaming state, and each batch recomputes only the
    affected innings. A replayed batch appends its balls again, which does not change any score.
    """
    columns = (
        *BALL_KEY,
        "delivery_seq",
        "batter",
        "runs_total",
        "wicket",
        "extras_type",
    )
    balls = aggregates.extract_ball_scores(
        workspace.received.read_stream("ball_by_ball", columns, max_files_per_batch)
    )
    table = LiveTable(workspace.store, "innings_scoreboard", INNINGS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            innings_balls = _append_and_read_state(
                batch, table.store, BALL_STATE_TABLE, INNINGS
            )
            table.upsert(aggregates.build_scoreboard(innings_balls), batch_id)
        finally:
            batch.unpersist()

    _run_streams(every_seconds, _build_stream_writer(table, balls, process_batch))
    return _build_job_result(
        workspace, table, aggregates.build_scoreboard(balls).schema
    )


def stream_tournament_leaders(
    workspace: Workspace,
    *,
    every_seconds: int | None = None,
    max_files_per_batch: int | None = None,
) -> JobResult:
    """Update each tournament's run and wicket standings, retracting figures from superseded documents.

    The source is either the ``landing_files`` table or a folder of raw files, where a correction may
    overwrite the original file. Malformed match files are quarantined.
    """
    quarantine_table = LiveTable(
        workspace.store, "tournament_quarantine", _QUARANTINE_KEY
    )
    processed_files = LiveTable(workspace.store, "tournament_files", ["path"])
    store = quarantine_table.store

    def process_batch(files: DataFrame, batch_id: int) -> None:
        validated_files = materialize(documents.judge(files))
        _quarantine_malformed_files(validated_files, quarantine_table, batch_id)
        standings.update_standings(store, files, validated_files)

    if not _watch_raw_files(
        workspace, processed_files, process_batch, every_seconds, max_files_per_batch
    ):
        files = workspace.received.read_stream(
            "landing_files", max_files_per_batch=max_files_per_batch
        )
        _run_streams(
            every_seconds, _build_stream_writer(processed_files, files, process_batch)
        )

    if store.latest(standings.LEADERS_TABLE) is None:
        process_batch(_create_empty_landing_files(workspace), 0)
    return JobResult(store.read(standings.LEADERS_TABLE))


def _watch_raw_files(
    workspace: Workspace,
    processed_files: LiveTable,
    process_batch: Callable[[DataFrame, int], None],
    every_seconds: int | None,
    max_files_per_batch: int | None,
) -> bool:
    """Ingest raw files from the inbox. Return False if the inbox is a table, which an empty folder may later become."""
    while folder := find_raw_folder(workspace.received):
        process_new_files(folder, processed_files, process_batch, max_files_per_batch)
        if not every_seconds:
            return True
        sleep(every_seconds)
    return False


def _quarantine_malformed_files(
    validated_files: DataFrame, table: LiveTable, batch_id: int
) -> None:
    malformed_files = documents.get_malformed_files(validated_files)
    if not malformed_files.isEmpty():
        table.upsert(malformed_files, batch_id)


def _create_empty_landing_files(workspace: Workspace) -> DataFrame:
    return workspace.spark.createDataFrame([], to_ddl(TABLE_SCHEMAS["landing_files"]))


def _append_and_read_state(
    batch: DataFrame, store: TableStore, table: str, key: Sequence[str]
) -> DataFrame:
    """Append the batch to the state table ``table`` and return all stored rows for the batch's keys.

    A Bloom filter avoids a shuffle. False positives return all rows of a few other keys, whose totals are unchanged.
    """
    state = append_to_buckets(store, table, batch)
    bucket_ids, *match_range = batch.selectExpr(
        f"collect_set({MATCH_BUCKET_EXPR})", "min(match_id)", "max(match_id)"
    ).first()
    candidates = read_buckets(state, bucket_ids).filter(
        F.col("match_id").between(*match_range)
    )
    return split_by_bloom_filter(candidates, build_bloom_filter(batch, key), key)[0]


def _build_stream_writer(
    table: LiveTable, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.folder}/checkpoint")


def _run_streams(every_seconds: int | None, *writers: DataStreamWriter) -> None:
    """Run the streams until all terminate; if one fails, stop the others and raise its error."""
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _build_job_result(
    workspace: Workspace, table: LiveTable, schema: StructType
) -> JobResult:
    df = table.read()
    return JobResult(workspace.spark.createDataFrame([], schema) if df is None else df)
