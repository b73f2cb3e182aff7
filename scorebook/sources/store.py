"""Versioned output tables. Each write creates a new version instead of overwriting data.

    <root>/<table>/v000001/part-*.parquet
                          /_PUBLISHED
                  /v000002/part-*.parquet

A job stages a version, validates it and then publishes it by writing the marker file. Reads resolve
to the highest published version, so a failed check or an aborted run leaves readers on the previous
one, earlier versions serve as backups, and a job can read the table it is replacing. Assumes a
single writer per table at a time.
"""

import json
import logging
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.errors import MissingInputError
from scorebook.sources.files import FileSystemClient
from scorebook.sources.formats import FileFormat, read_files, write_files

log = logging.getLogger(__name__)

PUBLISH_MARKER = "_PUBLISHED"
_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]{6,})")


@dataclass
class TableVersion:
    """A stored snapshot of a table. ``labels`` holds metadata set by the job that wrote it."""

    spark: SparkSession = field(repr=False)
    path: str
    format: FileFormat
    schema: StructType = field(repr=False)
    labels: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def folders(self) -> list[str]:
        """The data directories. Bucketed tables reference unchanged buckets in earlier versions."""
        table_path = self.path.rpartition("/")[0]
        return [
            f"{table_path}/{folder}" for folder in self.labels.get("shelves", ())
        ] or [self.path]

    @cached_property
    def rows(self) -> DataFrame:
        return read_files(self.spark, self.folders, self.format, self.schema)


class TableStore:
    """Reads and writes the versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystemClient(spark, root)
        self._highest_seen: dict[str, int] = {}
        self._staged: dict[str, set[str]] = {}

    def next_path(self, table: str) -> str:
        """Return the path for the table's next version. Version numbers of incomplete writes are not reused."""
        return self._path(table, self._highest(table) + 1)

    def stage(
        self,
        table: str,
        df: DataFrame,
        format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
    ) -> TableVersion:
        """Write ``df`` as an unpublished version that is not yet visible to readers."""
        path = self.next_path(table)
        write_files(df, path, format, partition_by=partition_by)
        version = TableVersion(self.spark, path, format, df.schema)
        self._staged.setdefault(table, set()).add(version.name)
        return version

    def stage_partitions(
        self, table: str, partition_column: str, partitions: Mapping[str, DataFrame]
    ) -> TableVersion:
        """Like :meth:`stage`, for data already split by a new ``partition_column``. Avoids a sort on write."""
        path = self.next_path(table)
        for value, partition_df in partitions.items():
            write_files(partition_df, f"{path}/{partition_column}={value}", "parquet")
        version = TableVersion(
            self.spark,
            path,
            "parquet",
            StructType([*partition_df.schema]).add(partition_column, "string"),
        )
        self._staged.setdefault(table, set()).add(version.name)
        return version

    def discard_own(self, table: str, keep: Collection[str]) -> None:
        """Delete versions staged by this instance, except those in ``keep``, so streams do not accumulate them."""
        staged_names = self._staged.get(table, set())
        for name in staged_names - set(keep):
            self._files.remove_folder(f"{self.root}/{table}/{name}")
            staged_names.remove(name)

    def publish(self, version: TableVersion, **labels) -> TableVersion:
        """Make a staged version the current one."""
        version.labels.update(labels)
        marker = {
            "format": version.format,
            "schema": version.schema.jsonValue(),
            "labels": version.labels,
        }
        self._files.create_text(f"{version.path}/{PUBLISH_MARKER}", json.dumps(marker))
        log.info("published %s", version.path)
        return version

    def write(
        self, table: str, df: DataFrame, format: FileFormat = "parquet", **labels
    ) -> DataFrame:
        """Stage and publish ``df``, then return the stored data."""
        return self.publish(self.stage(table, df, format), **labels).rows

    def history(self, table: str) -> Iterator[TableVersion]:
        """Yield the table's published versions, newest first."""
        for version_number in range(self._highest(table), 0, -1):
            path = self._path(table, version_number)
            if self._files.exists(f"{path}/{PUBLISH_MARKER}"):
                marker = json.loads(self._files.read_text(f"{path}/{PUBLISH_MARKER}"))
                schema = StructType.fromJson(marker["schema"])
                yield TableVersion(
                    self.spark, path, marker["format"], schema, marker["labels"]
                )

    def latest(self, table: str, **labels) -> TableVersion | None:
        """Return the latest published version that matches any ``labels`` given, or None if there is none."""
        return next(
            (v for v in self.history(table) if labels.items() <= v.labels.items()), None
        )

    def read(self, table: str) -> DataFrame:
        """Read the current version of the table."""
        current_version = self.latest(table)
        if current_version is None:
            raise MissingInputError(f"no published version of {table} in {self.root}")
        return current_version.rows

    def _path(self, table: str, version_number: int) -> str:
        return f"{self.root}/{table}/v{version_number:06d}"

    def _highest(self, table: str) -> int:
        """Return the highest version number in use. Lists the directory only once, as streams call this per batch."""
        max_version = self._highest_seen.get(table)
        if max_version is None:
            matches = map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                self._files.names_in(f"{self.root}/{table}"),
            )
            max_version = max((int(match[1]) for match in matches if match), default=0)
        while self._files.exists(self._path(table, max_version + 1)):
            max_version += 1
        self._highest_seen[table] = max_version
        return max_version
