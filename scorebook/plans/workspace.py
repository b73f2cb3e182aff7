"""The I/O context and result type shared by all jobs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.checks import enforce, repeated_keys
from scorebook.plans.identity_map import IdentityMap
from scorebook.session import create_scratch_dir, side_by_side
from scorebook.sources.formats import FileFormat
from scorebook.sources.store import TableStore
from scorebook.sources.tables import Source, TableReader

log = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class JobResult:
    """A job's main output ``rows`` and its lazily evaluated ``reports``.

    ``refusals`` lists the failed checks for jobs that return their rows even when validation fails.
    """

    rows: DataFrame
    reports: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    refusals: Sequence[str] = ()


class Workspace:
    """Access to the input tables at ``source`` and the table store at ``target``. Input files are never modified.

    Once a job has written its own version of an input, such as the enriched dimension or the
    corrected deliveries, ``inputs`` reads that version, and the current identity map replaces
    ``match_people``. ``received`` always reads from the source.
    """

    def __init__(self, spark: SparkSession, source: Source, target: str):
        self.spark = spark
        self.store = TableStore(spark, target)
        self.received = TableReader(spark, source)
        locations = replace(
            self.received.places, folders=(target, *self.received.places.folders)
        )
        self.identities = IdentityMap(
            self.store, self.received, TableReader(spark, locations)
        )
        self.inputs = TableReader(
            spark,
            replace(locations, successors={"match_people": self.identities.locate}),
        )

    @classmethod
    def temporary(cls, spark: SparkSession, source: Source) -> Self:
        """Create a workspace with an empty scratch store that lasts for the lifetime of the application."""
        return cls(spark, source, create_scratch_dir(spark))

    def side_by_side(self, *actions: Callable[[], T]) -> list[T]:
        """Run independent actions concurrently."""
        return side_by_side(self.spark, *actions)

    def maintained(self, table: str) -> DataFrame:
        """Return the latest version of a table that jobs update. The input only seeds it, even if given an explicit path."""
        current = self.store.latest(table)
        return current.rows if current else self.inputs.read_whole(table)

    def backed_up(self, table: str) -> DataFrame:
        """Like :meth:`maintained`, but snapshot the input for rollback if no stored version exists."""
        current = self.store.latest(table)
        return (
            current.rows
            if current
            else self.store.write(table, self.inputs.read_whole(table))
        )

    def publish_unique(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        format: FileFormat = "parquet",
        **labels,
    ) -> DataFrame:
        """Replace the table with ``df`` and return the published rows. Raises if ``key`` is not unique."""
        staged = self.store.stage(table, df, format)
        enforce({f"repeated keys in {table}": repeated_keys(staged.rows, key)})
        return self.store.publish(staged, **labels).rows

    def publish_once(
        self,
        run_id: str,
        table: str,
        build: Callable[[], DataFrame],
        key: Sequence[str],
    ) -> DataFrame:
        """Call :meth:`publish_unique` unless an earlier attempt with the same ``run_id`` already published the table."""
        published = self.store.latest(table, run=run_id)
        if published:
            log.info("%s was already finished by run %s", table, run_id)
            return published.rows
        return self.publish_unique(table, build(), key, run=run_id)
