"""Identity resolution queries: audits, proposals and the player links used to build the fact tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebook.learning import jobs as learning
from scorebook.operators import identity, links
from scorebook.operators.similar_names import find_similar_names
from scorebook.plans import identity as jobs
from scorebook.plans import merging, model, settlements
from scorebook.plans.workspace import Workspace
from scorebook.sources.tables import Source, TableReader


def build_multi_uuid_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return a per-match audit of uniquely named players that map to multiple UUIDs."""
    return jobs.build_multi_uuid_audit(Workspace.temporary(spark, source)).rows


def resolve_identity_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player-to-UUID link with its score, classification and assigned queue."""
    return jobs.resolve_identity_candidates(Workspace.temporary(spark, source)).rows


def identity_rebuild_precheck(spark: SparkSession, source: Source) -> DataFrame:
    """Return input sizes, resolution coverage and the impact of splits ahead of a rebuild."""
    return jobs.identity_rebuild_precheck(Workspace.temporary(spark, source)).rows


def apply_identity_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the people in each match with their player ID before and after the confirmed splits."""
    return jobs.apply_identity_splits(Workspace.temporary(spark, source)).rows


def update_identity_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return the people in stored and landed matches with their player ID after all decisions, and its provenance."""
    return merging.update_identity_map(Workspace.temporary(spark, source)).rows


def precheck_built_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Build a store from the inputs and report which facts and marts exist, how their IDs resolve, and their totals."""
    workspace = Workspace.temporary(spark, source)
    workspace.side_by_side(
        *(partial(workspace.backed_up, table) for table in ("dim_player", "dim_match"))
    )
    # Build the marts before applying the splits to reproduce a store that needs a rebuild.
    model.build_player_marts(workspace)
    jobs.apply_identity_splits(workspace)
    return jobs.precheck_built_tables(workspace).rows


def apply_decisions_to_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return the player dimension with split players added, duplicate IDs retired and surviving records backfilled."""
    return jobs.apply_decisions_to_dimension(Workspace.temporary(spark, source)).rows


def assign_match_namesakes(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each ambiguous name per match and team to the candidate who best fits that team, unless there is a tie."""
    return jobs.assign_match_namesakes(Workspace.temporary(spark, source)).rows


def settle_namesakes(spark: SparkSession, source: Source) -> DataFrame:
    """Return before and after stats for the careers that change when namesakes in a match are disambiguated by team."""
    return settlements.settle_namesakes(Workspace.temporary(spark, source)).rows


def propose_canonical_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a canonical player ID for each person stored under multiple IDs."""
    return jobs.propose_canonical_ids(Workspace.temporary(spark, source)).rows


def player_uuid_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the UUIDs associated with each player's name, ranking the 50 largest collisions."""
    people, dim_player = TableReader(spark, source).read_all(
        "match_people", "dim_player"
    )
    return identity.rank_collisions(identity.uuid_audit(people, dim_player))


def match_name_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the names that refer to multiple people within one match."""
    return identity.name_conflicts(TableReader(spark, source).read("match_people"))


def safe_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each unambiguous (match, scorecard name) pair to a player ID."""
    people, decisions = TableReader(spark, source).read_all(
        "match_people", "identity_decisions"
    )
    return links.build_safe_crosswalk(people, decisions)


def similar_name_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of players from the same country whose names differ by at most one character."""
    return find_similar_names(TableReader(spark, source).read("dim_player"))


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every player to a cluster based on shared UUIDs and external IDs."""
    dim_player, people, registry = TableReader(spark, source).read_all(
        "dim_player", "match_people", "people_registry"
    )
    return identity.clusters(dim_player, people, registry)


def learn_identity_links(spark: SparkSession, source: Source) -> DataFrame:
    """Rank registry candidates by likelihood for each player who cannot be resolved by external ID."""
    return learning.learn_identity_links(Workspace.temporary(spark, source)).rows
