"""Parquet and CSV readers and writers, configured for lossless round trips."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FileFormat = Literal["parquet", "csv"]

# Spreadsheets are limited to 2**20 rows per sheet, including the header.
MAX_SPREADSHEET_ROWS = 1_048_575

_CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null by default. Using a Unicode noncharacter as nullValue preserves empty strings.
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "nullValue": "\uffff",
    "enforceSchema": False,
}


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    format: FileFormat,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the files or directories at ``paths``. Without a schema, all CSV columns are strings.

    CSV values may contain newlines, so each file is read by a single task; see :func:`read_csv_lines`.
    """
    options = CSV_READ_OPTIONS if format == "csv" else {}
    return spark.read.load(
        paths if isinstance(paths, str) else list(paths), format, schema, **options
    )


def read_csv_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read splittable CSV with one record per line. A malformed record fails the job."""
    # Spark only detects rows with too few fields when column pruning and filter pushdown are both avoided.
    strict_options = {"multiLine": False, "mode": "FAILFAST", "columnPruning": False}
    return spark.read.load(
        path, "csv", schema, **CSV_READ_OPTIONS | strict_options
    ).filter("spark_partition_id() >= 0")


def write_files(
    df: DataFrame,
    path: str,
    format: FileFormat,
    *,
    partition_by: Sequence[str] = (),
    max_csv_rows: int = MAX_SPREADSHEET_ROWS,
) -> None:
    """Write ``df`` to a directory that must not already exist.

    Multiline CSV is not splittable, so each file is capped at ``max_csv_rows`` rows, which also
    keeps it small enough to open in a spreadsheet.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    if format == "csv":
        writer.options(**_CSV_WRITE_OPTIONS, maxRecordsPerFile=max_csv_rows).csv(path)
    else:
        writer.parquet(path)
