"""Locate input tables and read them using their declared schemas."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.errors import MissingInputError
from scorebook.functions.parsing import padded_date, real_number, whole_number
from scorebook.functions.sql import quote_identifier
from scorebook.session import side_by_side
from scorebook.sources.files import FileSystemClient
from scorebook.sources.formats import (
    CSV_READ_OPTIONS,
    FileFormat,
    read_csv_lines,
    read_files,
)
from scorebook.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl
from scorebook.sources.store import TableStore

log = logging.getLogger(__name__)

# By default, file streams ignore files over a week older than the newest one seen. Never drop late files.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class TableLocation:
    """The location of a table's files. ``schema`` and ``folders`` are set for tables published by a job."""

    path: str
    format: FileFormat
    schema: StructType | None = None
    folders: Sequence[str] = ()

    @property
    def paths(self) -> Sequence[str]:
        return self.folders or [self.path]


@dataclass(frozen=True)
class Places:
    """Table lookup configuration. A table's entry in ``paths`` takes precedence over searching ``folders`` in order.

    A path of the form ``<stored table>/<column>=<value>`` resolves to that partition of the current version.
    ``successors`` maps a table to a callable that returns an overriding location, if any. Tables in
    ``splittable`` have one CSV record per line, so their files can be split across tasks.
    """

    folders: tuple[str, ...]
    paths: Mapping[str, str] = field(default_factory=dict)
    successors: Mapping[str, Callable[[], TableLocation | None]] = field(
        default_factory=dict
    )
    splittable: Collection[str] = ()


Source = str | Places


class TableReader:
    """Reads input tables from a single directory or from :class:`Places`.

    A table is ``<name>.parquet``, ``<name>.csv``, or a directory ``<name>`` containing such files or
    published versions. Declared columns may be missing: jobs that use them fail during query
    planning, and other jobs are unaffected.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.places = source if isinstance(source, Places) else Places((str(source),))
        self._folders = [
            (folder.rstrip("/"), FileSystemClient(spark, folder))
            for folder in self.places.folders
        ]

    def find(self, table: str) -> TableLocation | None:
        """Return the table's location, or None if it is missing."""
        if table in self.places.successors and (
            override := self.places.successors[table]()
        ):
            return override
        if table in self.places.paths:
            return self._at(self.places.paths[table].rstrip("/"))
        for (folder, fs), suffix in product(self._folders, ("", ".parquet", ".csv")):
            path = f"{folder}/{table}{suffix}"
            if fs.exists(path) and (location := self._describe(fs, path)):
                return location
        return None

    def folder_holding(self, pattern: str) -> str | None:
        """Return the first search directory containing a file that matches the glob ``pattern``."""
        return next(
            (
                folder
                for folder, fs in self._folders
                if fs.any_match(f"{folder}/{pattern}")
            ),
            None,
        )

    def locate(self, table: str) -> TableLocation:
        """Return the table's location, or raise :class:`MissingInputError` if it is missing."""
        location = self.find(table)
        if location is None:
            raise self._missing([table])
        return location

    def require(self, *tables: str) -> None:
        """Check that all ``tables`` exist, or raise :class:`MissingInputError` listing the missing ones."""
        if missing_tables := [table for table in tables if self.find(table) is None]:
            raise self._missing(missing_tables)

    def read_as_stored(self, table: str) -> DataFrame:
        """Read the table without applying its declared schema."""
        location = self.locate(table)
        log.info("reading %s from %s", table, location.path)
        if location.format == "csv" and table in self.places.splittable:
            return read_csv_lines(self.spark, location.path, location.schema)
        return read_files(self.spark, location.paths, location.format, location.schema)

    def read(self, table: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read ``columns`` (by default, all declared columns present), cast to their declared types."""
        raw_df = self.read_as_stored(table)
        requested_schema = {name: TABLE_SCHEMAS[table][name] for name in columns}
        return conform_to_schema(
            raw_df, requested_schema or _get_declared_columns(raw_df, table), table
        )

    def read_whole(self, table: str) -> DataFrame:
        """Read the declared columns followed by any extra columns, for jobs that write the table back."""
        raw_df = self.read_as_stored(table)
        return conform_to_schema(
            raw_df, _get_declared_columns(raw_df, table), table, keep_others=True
        )

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read multiple tables, listing their files and inferring their schemas concurrently."""
        return side_by_side(
            self.spark, *(partial(self.read, table) for table in tables)
        )

    def read_optional(self, table: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with its declared schema if it is missing."""
        if self.find(table):
            return self.read(table)
        log.warning("%s is absent and counts as empty", table)
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in TABLE_SCHEMAS[table].items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs)

    def read_stream(
        self,
        table: str,
        columns: Sequence[str] = (),
        max_files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream ``columns`` (by default, all declared columns) from existing and new files, regardless of file age.

        The format is inferred from the existing files; an empty directory is treated as Parquet.
        """
        location = self.locate(table)
        path = location.path
        fs = FileSystemClient(self.spark, location.path)
        selected_columns = columns or list(TABLE_SCHEMAS[table])
        if location.schema:
            raise MissingInputError(
                f"{table} at {path} is a stored version, to which no file is ever added"
            )
        reader = self.spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        is_csv = location.format == "csv" and (
            path.endswith(".csv") or _contains_data_files(fs, path, "csv")
        )
        if is_csv or location.format == "parquet":
            # Fail fast on missing columns, before they can affect the streaming state.
            self.read(table, selected_columns)
        if is_csv:
            reader = (
                reader.format("csv")
                .options(**CSV_READ_OPTIONS)
                .schema(self.read_as_stored(table).schema)
            )
        else:
            reader = reader.format("parquet").schema(to_ddl(TABLE_SCHEMAS[table]))
        # File streams require a directory or a glob, so a single file is passed as a glob.
        stream_df = reader.load(
            path if fs.is_folder(path) else f"{path[:-1]}[{path[-1]}]"
        )
        return conform_to_schema(
            stream_df,
            {name: TABLE_SCHEMAS[table][name] for name in selected_columns},
            table,
        )

    def paths(self, *tables: str) -> list[str]:
        """Return the data paths of the given tables, skipping missing tables."""
        return [
            path
            for location in map(self.find, tables)
            if location
            for path in location.paths
        ]

    def _at(self, path: str) -> TableLocation | None:
        fs = FileSystemClient(self.spark, path)
        if fs.exists(path):
            return self._describe(fs, path)
        table_path, _, partition = path.rpartition("/")
        table_location = (
            self._at(table_path) if table_path and "=" in partition else None
        )
        if table_location and fs.exists(f"{table_location.path}/{partition}"):
            return TableLocation(
                f"{table_location.path}/{partition}", table_location.format
            )
        return None

    def _describe(self, fs: FileSystemClient, path: str) -> TableLocation | None:
        if path.endswith((".parquet", ".csv")):
            return TableLocation(path, "csv" if path.endswith(".csv") else "parquet")
        if fs.any_match(f"{path}/v[0-9][0-9][0-9][0-9][0-9][0-9]"):
            root, _, table = path.rpartition("/")
            version = TableStore(self.spark, root or ".").latest(table)
            return (
                TableLocation(
                    version.path, version.format, version.schema, version.folders
                )
                if version
                else None
            )
        return TableLocation(
            path, "parquet" if _contains_data_files(fs, path, "parquet") else "csv"
        )

    def _missing(self, tables: Sequence[str]) -> MissingInputError:
        searched_folders = " and ".join(self.places.folders)
        details = [
            f"{table} (looked in {self.places.paths.get(table, searched_folders)})"
            for table in tables
        ]
        return MissingInputError(f"missing input: {', '.join(details)}")


def conform_to_schema(
    df: DataFrame, schema: Schema, table: str, *, keep_others: bool = False
) -> DataFrame:
    """Select the columns of ``schema`` by case-insensitive name and cast them to their declared types.

    Passing the schema to the reader is not enough: CSV binds it by position, and Parquet fills
    missing columns with nulls instead of failing.
    """
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    if missing_columns := [name for name in schema if name not in source_types]:
        raise MissingInputError(
            f"{table} lacks the columns {', '.join(missing_columns)}"
        )
    cast_exprs = [
        f"{_build_cast_expr(name, source_types[name], schema[name])} AS {name}"
        for name in schema
    ]
    extra_columns = [
        quote_identifier(name)
        for name in df.columns
        if keep_others and name.lower() not in schema
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)


def _get_declared_columns(df: DataFrame, table: str) -> Schema:
    """Return the declared columns present in ``df``. If there are none, return them all so that validation fails."""
    present_columns = {name.lower() for name in df.columns}
    return {
        name: data_type
        for name, data_type in TABLE_SCHEMAS[table].items()
        if name in present_columns
    } or TABLE_SCHEMAS[table]


def _contains_data_files(fs: FileSystemClient, folder: str, format: FileFormat) -> bool:
    return any(
        fs.any_match(f"{folder}/{'*=*/' * depth}*.{format}") for depth in range(4)
    )


def _build_cast_expr(column: str, source_type: str, target_type: str) -> str:
    if source_type == target_type:
        return column
    if source_type == "string":
        if target_type in ("int", "bigint"):
            return whole_number(column, target_type, signed=True)
        if target_type == "double":
            return real_number(column)
        if target_type == "date":
            return padded_date(column)
    return f"try_cast({column} AS {target_type})"
