"""A merge-on-read table that supports micro-batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.operators.ordering import first_per_key
from scorebook.sources.store import TableStore

MAX_PARTS = 100


class LiveTable:
    """A table of the latest upserted row per ``key``, stored under ``<root>/live``.

    Each batch writes only its changed rows as a new part, and reads take each key's row from the
    latest part that has it. Parts are compacted once there are more than ``max_parts``. Readers need
    not specify the key. Parts written by a running stream are deleted one compaction after the one
    that replaced them, which gives in-flight reads time to finish.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        key: Sequence[str] = (),
        max_parts: int | None = None,
    ):
        self.store = TableStore(store.spark, f"{store.root}/live")
        self.name = name
        self._key = key
        self._max_parts = max_parts or MAX_PARTS
        self.folder = f"{self.store.root}/{name}"

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one batch. This is idempotent: a batch replayed after a restart writes the same rows again."""
        current = self.store.latest(self.name)
        existing_parts = current.labels["parts"] if current else []
        version = self.store.stage(
            self.name, changes.withColumn("part_no", F.lit(len(existing_parts)))
        )
        parts = [*existing_parts, version.name]
        if len(parts) > self._max_parts:
            compacted_df = self._latest_rows(
                parts, self._key, version.schema
            ).withColumn("part_no", F.lit(0))
            self.store.discard_own(self.name, keep=parts)
            version = self.store.stage(self.name, compacted_df)
            parts = [version.name]
        self.store.publish(version, parts=parts, key=list(self._key), batch=batch_id)

    def read(self) -> DataFrame | None:
        """Return the table as of the last committed batch, or None if no batch has been committed."""
        current = self.store.latest(self.name)
        if current is None:
            return None
        return self._latest_rows(
            current.labels["parts"], current.labels["key"], current.schema
        ).drop("part_no")

    def _latest_rows(
        self, parts: Sequence[str], key: Sequence[str], schema: StructType
    ) -> DataFrame:
        df = self.store.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )
        return first_per_key(df, key, ["part_no DESC"]) if len(parts) > 1 else df
