"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import enrichment, profiling, validation
from scorebook.operators.links import build_match_links
from scorebook.plans import quality as jobs
from scorebook.plans.workspace import Workspace
from scorebook.sources.tables import Source, TableReader


def validate_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return every validation failure for each quarantined delivery."""
    return jobs.validate_deliveries(Workspace.temporary(spark, source)).rows


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate natural keys in the raw tables; the ``check_natural_keys`` job enforces this check."""
    tables = TableReader(spark, source).read_all(*validation.NATURAL_KEYS)
    return validation.find_duplicate_natural_keys(
        dict(zip(validation.NATURAL_KEYS, tables))
    )


def dangling_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report orphaned foreign keys: match ids, player ids and UUIDs missing from the referenced table."""
    tables = TableReader(spark, source).read_all(*validation.FOREIGN_KEY_TABLES)
    return validation.find_orphaned_foreign_keys(
        dict(zip(validation.FOREIGN_KEY_TABLES, tables))
    )


def protected_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Report what an unconditional overwrite from the enrichment preview would change.

    The ``check_protected_columns`` job enforces this check.
    """
    dim_player, preview = TableReader(spark, source).read_all(
        "dim_player", "enrichment_preview"
    )
    return enrichment.compute_preview_impact(dim_player, preview)


def coverage_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the completeness of each column in the player dimension."""
    return profiling.coverage(TableReader(spark, source).read("dim_player"))


def attribute_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count players per country, role, style and photo source, without normalizing the values."""
    attributes = ("country", "role", "batting_style", "bowling_style", "photo_source")
    return profiling.compute_value_distribution(
        TableReader(spark, source).read("dim_player"), attributes, count_as="players"
    )


def shared_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report external ids, photos and names shared by more than one player."""
    return validation.find_shared_values(TableReader(spark, source).read("dim_player"))


def invalid_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Report players with invalid dates or an invalid role."""
    return validation.find_invalid_metadata(
        TableReader(spark, source).read("dim_player")
    )


def source_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Report attribute conflicts between the player dimension and the provider profiles."""
    dim_player, profiles = TableReader(spark, source).read_all(
        "dim_player", "provider_profiles"
    )
    return validation.find_source_conflicts(dim_player, profiles)


def unresolved_records(spark: SparkSession, source: Source) -> DataFrame:
    """Report names in the deliveries that do not resolve to a player, with the reason and the affected stats."""
    deliveries, people, dim_player = TableReader(spark, source).read_all(
        "ball_by_ball", "match_people", "dim_player"
    )
    return validation.find_unresolved_names(deliveries, people, dim_player)


def reconcile_match_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each match's recorded runs against the batting and bowling table totals."""
    deliveries, people = TableReader(spark, source).read_all(
        "ball_by_ball", "match_people"
    )
    return validation.reconcile_runs(deliveries, build_match_links(people))
