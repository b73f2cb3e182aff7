"""Publish multiple tables atomically, so readers never see a mix of old and new versions.

<root>/<release>/v000001/<table>/part-*.csv
                        /manifest/part-*.csv
                        /_PUBLISHED
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from scorebook.errors import CheckFailed, MissingInputError
from scorebook.functions.sql import to_named_columns, quote
from scorebook.session import side_by_side
from scorebook.sources.formats import MAX_SPREADSHEET_ROWS, read_files, write_files
from scorebook.sources.store import TableStore, TableVersion

MANIFEST_TABLE = "manifest"


def publish_release(
    store: TableStore,
    release: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
    max_rows_per_file: int = MAX_SPREADSHEET_ROWS,
) -> DataFrame:
    """Build, export and validate every table, then publish the release and return its manifest."""
    spark = store.spark
    release_path = store.next_path(release)
    export_tasks = (
        partial(_export_table, build, f"{release_path}/{name}", max_rows_per_file)
        for name, build in table_builders.items()
    )
    exported_tables = dict(zip(table_builders, side_by_side(spark, *export_tasks)))

    manifest_df = _build_manifest(spark, exported_tables)
    write_files(manifest_df, f"{release_path}/{MANIFEST_TABLE}", "csv")
    schemas = {name: df.schema.jsonValue() for name, (df, _) in exported_tables.items()}
    store.publish(
        TableVersion(spark, release_path, "csv", manifest_df.schema), tables=schemas
    )
    return read_files(
        spark, f"{release_path}/{MANIFEST_TABLE}", "csv", manifest_df.schema
    )


def read_release(store: TableStore, release: str, table: str) -> DataFrame:
    """Read a table from the current release using its original schema."""
    current_version = store.latest(release)
    if current_version is None or table not in current_version.labels["tables"]:
        raise MissingInputError(
            f"no published {release} with a table {table} in {store.root}"
        )
    schema = StructType.fromJson(current_version.labels["tables"][table])
    return read_files(store.spark, f"{current_version.path}/{table}", "csv", schema)


def _export_table(
    build: Callable[[], DataFrame], path: str, max_rows_per_file: int
) -> tuple[DataFrame, int]:
    """Write a table, read it back and check that the row counts match. Return the stored data and its row count."""
    df, write_metrics = build(), Observation()
    write_files(
        df.observe(write_metrics, *to_named_columns(rows="count(*)")),
        path,
        "csv",
        max_csv_rows=max_rows_per_file,
    )
    stored_df = read_files(df.sparkSession, path, "csv", df.schema)
    row_count = stored_df.count()
    if row_count != write_metrics.get["rows"]:
        raise CheckFailed(
            f"{path}: {write_metrics.get['rows']} rows were written but {row_count} read back"
        )
    return stored_df, row_count


def _build_manifest(
    spark: SparkSession, exported_tables: Mapping[str, tuple[DataFrame, int]]
) -> DataFrame:
    values_sql = ", ".join(
        f"({quote(name)}, {row_count}L, {len(df.columns)}, {len(df.inputFiles())})"
        for name, (df, row_count) in exported_tables.items()
    )
    return spark.sql(
        f"VALUES {values_sql} AS manifest(table_name, row_count, column_count, file_count)"
    ).coalesce(1)
