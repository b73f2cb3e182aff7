"""Bucket large tables by match or player ID so that updates rewrite only the affected partitions.

<root>/<table>/v000001/shelf=7/part-*.parquet
                      /shelf=8/part-*.parquet
              /v000002/shelf=8/part-*.parquet
                      /_PUBLISHED               lists v000001/shelf=7 and v000002/shelf=8
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from scorebook.sources.files import FileSystemClient
from scorebook.sources.store import TableStore, TableVersion

# Matches played or corrected together have adjacent IDs, so each contiguous ID range shares a bucket.
MATCH_ID_RANGE_SIZE = 1024
NUM_BUCKETS = 1024
MAX_FOLDERS_PER_SHELF = 16


def build_bucket_expr(id_column: str) -> str:
    """Build a SQL expression that maps a numeric ID column to a bucket ID."""
    return f"pmod(coalesce({id_column}, 0) div {MATCH_ID_RANGE_SIZE}, {NUM_BUCKETS})"


MATCH_BUCKET_EXPR = build_bucket_expr("match_id")


def collect_bucket_ids(rows: DataFrame, shelf: str = MATCH_BUCKET_EXPR) -> list[int]:
    """Collect the distinct bucket IDs of ``rows``. There are at most :data:`NUM_BUCKETS`."""
    return rows.selectExpr(f"collect_set({shelf})").first()[0]


def read_buckets(version: TableVersion, shelves: Collection[int]) -> DataFrame:
    """Read the given buckets without listing any other partition directories."""
    folders = [
        folder
        for folder in version.labels["shelves"]
        if _parse_bucket_id(folder) in shelves
    ]
    return (
        replace(version, labels={"shelves": folders}).rows
        if folders
        else version.rows.limit(0)
    )


def stage_buckets(
    store: TableStore,
    table: str,
    base_version: TableVersion | None,
    rows: DataFrame,
    emptied: Collection[int],
    shelf: str = MATCH_BUCKET_EXPR,
) -> TableVersion:
    """Stage ``base_version`` with the ``emptied`` buckets dropped and ``rows`` added. Only ``rows`` are written."""
    base_folders = base_version.labels.get("shelves", ()) if base_version else ()
    retained_folders = [
        folder for folder in base_folders if _parse_bucket_id(folder) not in emptied
    ]
    bucketed_df = rows.selectExpr("*", f"{shelf} AS shelf").hint("rebalance", "shelf")
    version = store.stage(table, bucketed_df, partition_by=["shelf"])
    entry_names = FileSystemClient(store.spark, version.path).names_in(version.path)
    new_folders = [
        f"{version.name}/{name}"
        for name in sorted(entry_names)
        if name.startswith("shelf=")
    ]
    return replace(
        version, schema=rows.schema, labels={"shelves": retained_folders + new_folders}
    )


def append_to_buckets(store: TableStore, table: str, rows: DataFrame) -> TableVersion:
    """Append ``rows`` and publish the table, compacting any bucket that spans too many directories."""
    current_version = store.latest(table)
    folder_counts = Counter(
        map(
            _parse_bucket_id,
            current_version.labels["shelves"] if current_version else (),
        )
    )
    buckets_to_compact = [
        bucket_id
        for bucket_id, count in folder_counts.items()
        if count >= MAX_FOLDERS_PER_SHELF
    ]
    if buckets_to_compact:
        rows = rows.unionByName(read_buckets(current_version, buckets_to_compact))
    version = store.publish(
        stage_buckets(store, table, current_version, rows, emptied=buckets_to_compact)
    )
    store.discard_own(
        table,
        keep={
            version.name,
            *(folder.partition("/")[0] for folder in version.labels["shelves"]),
        },
    )
    return version


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
