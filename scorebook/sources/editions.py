"""Incremental updates to a group of bucketed tables, where no delta may be applied twice.

All tables in an update are published under one snapshot id (the ``edition`` label), and a commit
record with that id is written last. The next update builds on the versions referenced by the latest
commit record, so anything published in between by an interrupted update or another job is superseded.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.errors import MissingInputError
from scorebook.operators.joins import broadcast_if_small
from scorebook.session import materialize, side_by_side
from scorebook.sources.shelves import (
    NUM_BUCKETS,
    read_buckets,
    collect_bucket_ids,
    stage_buckets,
)
from scorebook.sources.store import TableStore, TableVersion

ALL_BUCKETS = range(NUM_BUCKETS)


@dataclass(frozen=True)
class AffectedKeys:
    """The keys affected by an update and the buckets that contain them.

    Attributes:
        key: SQL expression for a row's key.
        shelf: SQL expression for a row's bucket id.
        values: The affected key values, or ``None`` if all rows are affected.
        shelves: The ids of the affected buckets.
    """

    key: str
    shelf: str
    values: DataFrame | None = None
    shelves: Collection[int] = ALL_BUCKETS

    @classmethod
    def by(cls, df: DataFrame, key_expr: str, bucket_expr: str) -> Self:
        """Create an instance from the distinct keys in ``df``."""
        key_buckets = materialize(
            df.selectExpr(
                f"{key_expr} AS _touched", f"{bucket_expr} AS shelf"
            ).distinct()
        )
        keys = (
            broadcast_if_small(key_buckets.drop("shelf"))
            if key_expr == "match_id"
            else key_buckets.drop("shelf")
        )
        return cls(
            key_expr, bucket_expr, keys, collect_bucket_ids(key_buckets, "shelf")
        )

    def inside(self, df: DataFrame) -> DataFrame:
        return df if self.values is None else self._join(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return df.limit(0) if self.values is None else self._join(df, "left_anti")

    def on_shelves(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the affected buckets, regardless of their key."""
        return df.filter(
            f"{self.shelf} IN ({', '.join(map(str, self.shelves)) or 'NULL'})"
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.values, F.expr(f"{self.key} = _touched"), how)


class SnapshotUpdate:
    """Stages and publishes the next snapshot of the tables listed in the latest record in ``commit_table``.

    With ``afresh``, any previous snapshot is ignored and an initial one is built.
    """

    def __init__(self, store: TableStore, commit_table: str, *, afresh: bool = False):
        self._store = store
        self._record = commit_table
        self._previous = None if afresh else store.latest(commit_table)
        self._staged: dict[str, TableVersion] = {}

    @property
    def previous_is_shown(self) -> bool:
        """Whether the previous snapshot is still the latest published version of every table."""
        tables = self._previous.labels["tables"]
        return all(
            self._version(table).path == self._store.latest(table).path
            for table in tables
        )

    def previous(self) -> dict[str, DataFrame]:
        """Read every table in the previous snapshot."""
        if self._previous is None:
            raise MissingInputError(
                f"no published version of {self._record} in {self._store.root}"
            )
        tables = self._previous.labels["tables"]
        read_actions = (
            lambda table=table: self._version(table).rows for table in tables
        )
        return dict(zip(tables, side_by_side(self._store.spark, *read_actions)))

    def held(
        self,
        table: str,
        template_df: DataFrame,
        bucket_ids: Collection[int] = ALL_BUCKETS,
    ) -> DataFrame:
        """Read the given buckets of ``table`` from the previous snapshot.

        If there is no previous snapshot, return an empty DataFrame with the schema of ``template_df``.
        """
        if self._previous is None:
            return template_df.limit(0)
        return read_buckets(self._version(table), bucket_ids)

    def stage(
        self, tables: Mapping[str, DataFrame], affected: AffectedKeys
    ) -> dict[str, DataFrame]:
        """Rewrite each table's ``affected`` buckets with the given rows and return the staged rows."""

        def stage_table(table: str) -> DataFrame:
            base_version = self._previous and self._version(table)
            self._staged[table] = stage_buckets(
                self._store,
                table,
                base_version,
                tables[table],
                affected.shelves,
                affected.shelf,
            )
            return read_buckets(self._staged[table], affected.shelves)

        return dict(
            zip(
                tables,
                side_by_side(
                    self._store.spark,
                    *(partial(stage_table, table) for table in tables),
                ),
            )
        )

    def replace(
        self, tables: Mapping[str, DataFrame], affected: AffectedKeys
    ) -> tuple[dict, dict]:
        """Stage the given rows in place of those with an affected key. Return the new and old rows by table."""
        existing = {
            table: self.held(table, df, affected.shelves)
            for table, df in tables.items()
        }
        staged = self.stage(
            {
                name: affected.outside(existing[name]).unionByName(tables[name])
                for name in tables
            },
            affected,
        )
        return tuple(
            {table: affected.inside(df) for table, df in state.items()}
            for state in (staged, existing)
        )

    def keep_the_rest(self) -> None:
        """Carry forward all unstaged tables unchanged. The new versions only reference the existing buckets."""
        unchanged = {
            table: df.limit(0)
            for table, df in self.previous().items()
            if table not in self._staged
        }
        self.stage(unchanged, AffectedKeys(key="true", shelf="0", shelves=()))

    def publish(self, commit_df: DataFrame, **labels) -> DataFrame:
        """Publish all staged tables, then the commit record ``commit_df``, and return the stored record."""
        snapshot_id = uuid.uuid4().hex
        staged_commit = self._store.stage(self._record, commit_df)
        for version in self._staged.values():
            self._store.publish(version, edition=snapshot_id, **labels)
        return self._store.publish(
            staged_commit, edition=snapshot_id, tables=list(self._staged)
        ).rows

    def _version(self, table: str) -> TableVersion:
        version = self._store.latest(table, edition=self._previous.labels["edition"])
        if version is None:
            raise MissingInputError(
                f"the version of {table} that {self._previous.path} belongs to is gone"
            )
        return version
