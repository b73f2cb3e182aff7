"""Ingest a directory of raw files in micro-batches.

Spark's file source processes each path only once, so it would miss a correction that overwrites the
original file. This module treats a file as new whenever its path, modification time or length changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ordering import Series, accumulate_in_slices
from scorebook.session import materialize
from scorebook.sources.inbox import (
    FILE_METADATA_COLUMNS,
    list_text_files,
    read_listed_files,
)
from scorebook.sources.store import TableVersion
from scorebook.streaming.live_table import LiveTable

MAX_FILES_PER_BATCH = 10_000


def process_new_files(
    folder: str,
    processed_files: LiveTable,
    apply_batch: Callable[[DataFrame, int], None],
    max_files: int | None = None,
) -> None:
    """Call ``apply_batch`` on the files not yet in ``processed_files``, using the ``landing_files`` schema.

    Numbering continues from earlier files, ordered by modification time and then path. Delivery is
    at-least-once: a batch is marked as processed only after it is applied, so it may be replayed after
    a restart. File numbers are persisted beforehand, so they stay stable even if more files arrive in
    the meantime. No other files are opened.
    """
    store, queue_table, max_files = (
        processed_files.store,
        f"{processed_files.name}_queue",
        max_files or MAX_FILES_PER_BATCH,
    )

    def process_queue(queue_version: TableVersion, last_processed_no: int) -> int:
        for first_file_no in range(
            last_processed_no + 1, queue_version.labels["last_file_no"] + 1, max_files
        ):
            batch_df = queue_version.rows.filter(
                F.col("file_no").between(first_file_no, first_file_no + max_files - 1)
            )
            apply_batch(materialize(read_listed_files(folder, batch_df)), first_file_no)
            processed_files.upsert(batch_df, first_file_no)
        return max(last_processed_no, queue_version.labels["last_file_no"])

    processed_df = processed_files.read()
    last_processed_no = (
        0
        if processed_df is None
        else processed_df.selectExpr("max(file_no)").first()[0]
    )
    if previous_queue := store.latest(queue_table):
        last_processed_no, processed_df = (
            process_queue(previous_queue, last_processed_no),
            processed_files.read(),
        )

    listing_df = list_text_files(store.spark, folder)
    new_files_df = materialize(
        listing_df
        if processed_df is None
        else listing_df.join(processed_df, FILE_METADATA_COLUMNS, "left_anti")
    )
    if new_file_count := new_files_df.count():
        numbered_df = accumulate_in_slices(
            new_files_df, Series([], ["modificationTime", "path"], position="place")
        )
        staged_queue = store.stage(
            queue_table,
            numbered_df.selectExpr(
                *new_files_df.columns, f"{last_processed_no} + place AS file_no"
            ),
        )
        process_queue(
            store.publish(
                staged_queue, last_file_no=last_processed_no + new_file_count
            ),
            last_processed_no,
        )
        store.discard_own(queue_table, keep=[staged_queue.name])
