"""Read raw text files and images from a Parquet table or directly from a directory."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from scorebook.functions.sql import is_in
from scorebook.operators.ordering import Series, accumulate_in_slices
from scorebook.session import create_scratch_dir
from scorebook.sources.files import FileSystemClient
from scorebook.sources.tables import TableReader

RAW_FILE_GLOB = "*.{json,csv}"
# Columns used to detect file changes without reading the content.
FILE_METADATA_COLUMNS = ["path", "modificationTime", "length"]
DESCRIBED_AT_ONCE = 10_000

_LANDING_FILE_EXPRS = (
    "file_no",
    "substring_index(path, '/', -1) AS file_name",
    "modificationTime AS modified_at",
    "make_valid_utf8(string(content)) AS body",
)


def find_raw_folder(tables: TableReader) -> str | None:
    """Return the raw file directory, or None if ``landing_files`` is a Parquet table.

    Prefers a ``landing_files`` directory and falls back to the input directory if it contains raw files.
    """
    if not tables.find("landing_files") and (
        folder := tables.folder_holding(RAW_FILE_GLOB)
    ):
        return folder
    location = tables.locate("landing_files")
    return None if location.format == "parquet" else location.path


def read_inbox(tables: TableReader) -> DataFrame:
    """Read the raw files from their directory or table, using the ``landing_files`` schema."""
    folder = find_raw_folder(tables)
    return (
        read_text_files(tables.spark, folder)
        if folder
        else tables.read("landing_files")
    )


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read JSON and CSV files, including empty ones, numbered by modification time and then path."""
    files_df = _include_empty_files(
        _read_binary_files(spark, folder, RAW_FILE_GLOB), folder
    )
    arrival_order = Series([], ["modificationTime", "path"], position="file_no")
    file_numbers_df = accumulate_in_slices(
        files_df.selectExpr("path", "modificationTime"), arrival_order
    )
    return files_df.join(file_numbers_df.drop("modificationTime"), "path").selectExpr(
        *_LANDING_FILE_EXPRS
    )


def list_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the :data:`FILE_METADATA_COLUMNS` and ``uri`` (null if empty) of the files :func:`read_text_files` reads."""
    return _include_empty_files(
        _read_binary_files(spark, folder, RAW_FILE_GLOB), folder
    ).select(*FILE_METADATA_COLUMNS, "uri")


def read_listed_files(folder: str, listing_df: DataFrame) -> DataFrame:
    """Read a batch from :func:`list_text_files`, with ``file_no`` assigned, using the ``landing_files`` schema.

    The URIs are pushed down to the scan as a filter, so the batch size must be bounded. Files
    modified or deleted since they were listed are skipped.
    """
    uri_filter = is_in(
        "_metadata.file_path", listing_df.selectExpr("collect_list(uri)").first()[0]
    )
    non_empty_df = (
        _read_binary_files(listing_df.sparkSession, folder, RAW_FILE_GLOB)
        .filter(uri_filter)
        .join(listing_df, FILE_METADATA_COLUMNS)
    )
    empty_files_df = listing_df.filter("length = 0").selectExpr("*", "X'' AS content")
    return non_empty_df.unionByName(empty_files_df).selectExpr(*_LANDING_FILE_EXPRS)


def read_images(tables: TableReader) -> DataFrame:
    """Read ``image_files`` from a Parquet table or from the subdirectories of a directory with that name."""
    location = tables.locate("image_files")
    if location.format == "parquet":
        return tables.read("image_files")
    return read_image_files(tables.spark, location.path)


def read_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files at ``<root>/<folder>/<file_name>`` using the ``image_files`` schema."""
    path_exprs = (
        "split_part(path, '/', -1) AS file_name",
        "split_part(path, '/', -2) AS folder",
    )
    return _include_empty_files(_read_binary_files(spark, root), root).selectExpr(
        *path_exprs, "content"
    )


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the file metadata under ``paths`` to detect added, deleted or rewritten files. No content is read."""
    digest_expr = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    files_df = _read_binary_files(spark, paths)
    return f"{files_df.selectExpr(digest_expr).first()[0]}{_get_input_file_uris(files_df).toSet().hashCode() % 2**32:08X}"


def _read_binary_files(
    spark: SparkSession, paths: str | list[str], glob_pattern: str = "*"
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=glob_pattern)
        .load(paths)
    )


def _get_input_file_uris(files_df: DataFrame):
    """Return all input file URIs, including empty files. They stay in the JVM, where Spark already holds them."""
    array_seq = getattr(
        files_df.sparkSession._jvm, "scala.collection.immutable.ArraySeq"
    )
    return array_seq.unsafeWrapArray(files_df._jdf.inputFiles())


def _include_empty_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Return the metadata, ``content`` and ``uri`` of every listed file, including the empty ones Spark skips."""
    spark = files_df.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uri_dataset = spark._jsparkSession.createDataset(
        _get_input_file_uris(files_df), string_encoder
    )
    skipped_uris_df = DataFrame(uri_dataset.toDF(), spark).exceptAll(
        files_df.selectExpr("input_file_name()")
    )
    non_empty_df = files_df.selectExpr(
        *FILE_METADATA_COLUMNS, "content", "_metadata.file_path AS uri"
    )
    empty_files_df = _get_modification_times(
        skipped_uris_df, FileSystemClient(spark, folder)
    )
    return (
        non_empty_df.union(
            empty_files_df.selectExpr(
                "path", "timestamp_millis(written)", "0L", "X''", "NULL"
            )
        )
        if empty_files_df
        else non_empty_df
    )


def _get_modification_times(
    uris_df: DataFrame, fs: FileSystemClient
) -> DataFrame | None:
    """Fetch and stage each file's ``path`` and ``written`` time in batches. Return None if there are no files."""
    spark = uris_df.sparkSession
    uri_rows = uris_df.toLocalIterator()
    scratch_path = None
    schema = "path string, written long"
    while metadata_batch := [
        fs.describe(uri) for (uri,) in islice(uri_rows, DESCRIBED_AT_ONCE)
    ]:
        scratch_path = scratch_path or f"{create_scratch_dir(spark)}/files"
        spark.createDataFrame(metadata_batch, schema).coalesce(1).write.parquet(
            scratch_path, mode="append"
        )
    return scratch_path and spark.read.schema(schema).parquet(scratch_path)
