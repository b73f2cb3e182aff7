"""The match-level identity map, kept in sync with its inputs.

The map starts from the ``match_people`` input. People from landed documents replace the rows for
the same match, and identity decisions are then applied up to the widest scope published so far.
Each stored map is labelled with that scope and with fingerprints of its inputs. If any of these
have changed, the map is rebuilt for the job that reads it.
"""

import logging
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame

from scorebook.operators import links
from scorebook.operators.checks import enforce_unique
from scorebook.session import create_scratch_dir, side_by_side
from scorebook.sources.inbox import fingerprint
from scorebook.sources.store import TableStore, TableVersion
from scorebook.sources.tables import TableLocation, TableReader

log = logging.getLogger(__name__)

RESOLVED_MAP_TABLE = "match_people_resolved"
# People listed in merged documents. The landed table also includes documents pending a merge.
MERGED_PEOPLE_TABLE = "merged_people"
LANDED_PEOPLE_TABLE = "landed_people"

# Which decisions a map applies. Each scope includes the previous one.
DecisionScope = Literal["none", "splits", "all"]


class IdentityMap:
    """Identity map for one ``store``. ``source_reader`` reads source tables; ``inputs`` prefers stored versions."""

    def __init__(
        self, store: TableStore, source_reader: TableReader, inputs: TableReader
    ):
        self._store = store
        self._received = source_reader
        self._inputs = inputs
        self._stand_in: TableVersion | None = None

    @property
    def scope(self) -> DecisionScope:
        """The decision scope of the stored map."""
        stored = self._store.latest(RESOLVED_MAP_TABLE)
        return stored.labels.get("scope", "all") if stored else "none"

    def unresolved(self) -> DataFrame:
        """Return the people from stored and landed matches with no decisions applied."""
        landed = self._landed()
        return (
            self._with_landed(landed.rows)
            if landed
            else self._received.read("match_people")
        )

    def resolved(self, landed_people: DataFrame | None = None) -> DataFrame:
        """Return the map with ``landed_people`` merged in and all decisions applied, without storing it."""
        return links.resolve_people(
            self._with_landed(landed_people), self._inputs.read("identity_decisions")
        )

    def land(self, people: DataFrame) -> None:
        """Record ``people`` as the people from all documents, merged or pending. Valid until the next merge."""
        merged = self._store.latest(MERGED_PEOPLE_TABLE)
        self._store.write(LANDED_PEOPLE_TABLE, people, merged=merged and merged.name)

    def publish(self, scope: DecisionScope = "none") -> DataFrame:
        """Rebuild and publish the map with at least ``scope``. The scope never narrows, so no decision is reverted."""
        return self._build(
            self._store, max(scope, self.scope, key=get_args(DecisionScope).index)
        ).rows

    def locate(self) -> TableLocation | None:
        """Return the current map's location, or None if ``match_people`` can be used as is. Does not modify the store."""
        stored = self._store.latest(RESOLVED_MAP_TABLE)
        if not (stored or self._landed() and self._received.find("match_people")):
            return self._received.find(RESOLVED_MAP_TABLE)
        expected_labels = self._labels(self.scope).items()
        current = next(
            (
                version
                for version in (stored, self._stand_in)
                if version and expected_labels <= version.labels.items()
            ),
            None,
        )
        if current is None:
            log.warning(
                "the stored identity map is out of date, so this job makes its own"
            )
            spark = self._store.spark
            current = self._stand_in = self._build(
                TableStore(spark, create_scratch_dir(spark)), self.scope
            )
        return TableLocation(current.path, current.format, current.schema)

    def _build(self, store: TableStore, scope: DecisionScope) -> TableVersion:
        # Compute the labels first so that an input change during the build is never recorded as applied.
        labels = self._labels(scope)
        landed = self._landed()
        if scope == "all":
            staged = store.stage(
                RESOLVED_MAP_TABLE, self.resolved(landed and landed.rows)
            )
            enforce_unique(links.IDENTITY_MAP_KEY, **{RESOLVED_MAP_TABLE: staged.rows})
        elif scope == "splits":
            decisions = self._inputs.read("identity_decisions")
            staged = store.stage(
                RESOLVED_MAP_TABLE, links.apply_splits(self.unresolved(), decisions)
            )
        else:
            staged = store.stage(RESOLVED_MAP_TABLE, self.unresolved())
        return store.publish(staged, **labels)

    def _labels(self, scope: DecisionScope) -> dict[str, str | None]:
        """Return labels that fingerprint the inputs of a map with this scope. Missing inputs are omitted."""
        spark, landed = self._store.spark, self._landed()
        paths = {
            "match_people": self._received.paths("match_people"),
            "dim_player": self._inputs.paths("dim_player") if landed else [],
            "identity_decisions": (
                self._inputs.paths("identity_decisions") if scope != "none" else []
            ),
        }
        available_tables = [table for table in paths if paths[table]]
        fingerprints = side_by_side(
            spark,
            *(partial(fingerprint, spark, paths[table]) for table in available_tables)
        )
        return {
            "scope": scope,
            "landed": landed and landed.path,
            **dict(zip(available_tables, fingerprints)),
        }

    def _landed(self) -> TableVersion | None:
        merged = self._store.latest(MERGED_PEOPLE_TABLE)
        landed = self._store.latest(LANDED_PEOPLE_TABLE)
        return (
            landed
            if landed and landed.labels["merged"] == (merged and merged.name)
            else merged
        )

    def _with_landed(self, landed_people: DataFrame | None) -> DataFrame:
        people = self._received.read("match_people")
        players = self._inputs.read_optional("dim_player")
        empty_people = people.drop("final_player_id").limit(0)
        return links.merge_landed_people(
            people, empty_people if landed_people is None else landed_people, players
        )
