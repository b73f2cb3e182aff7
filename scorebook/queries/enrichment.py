"""Queries that build, enrich and clean the player dimension."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.learning import jobs as learning
from scorebook.operators import cleaning, roles, styles
from scorebook.plans import enrichment as jobs
from scorebook.plans import profiles
from scorebook.plans.ingestion import conform_delivery_exports
from scorebook.plans.workspace import Workspace
from scorebook.sources.exports import add_delivery_seq
from scorebook.sources.tables import Source, TableReader


def build_player_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return the existing players, plus a new ID for each unmatched name in the deliveries."""
    return jobs.build_player_dimension(Workspace.temporary(spark, source)).rows


def build_metadata_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest provider profile fetched for each player's external ID."""
    return jobs.build_metadata_preview(Workspace.temporary(spark, source)).rows


def apply_profile_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's name, role and styles after filling missing values from the preview."""
    return jobs.apply_profile_enrichment(Workspace.temporary(spark, source)).rows


def apply_birth_date_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's birth date after enrichment, and how it compares with the proposed value."""
    return jobs.apply_birth_date_enrichment(Workspace.temporary(spark, source)).rows


def apply_country_career_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the player dimension with country and career dates from the reviewed preview."""
    return jobs.apply_country_career_enrichment(Workspace.temporary(spark, source)).rows


def enrich_from_provider_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return players with missing values filled from their latest profile and career dates derived from match data."""
    return jobs.enrich_from_provider_profiles(Workspace.temporary(spark, source)).rows


def finalize_bowling_style(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's final bowling style and its source."""
    return jobs.finalize_bowling_style(Workspace.temporary(spark, source)).rows


def bowling_style_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return an audit log of the bowling style rules applied to each player, with old and new values."""
    reader = TableReader(spark, source)
    dim_player, name_lookups = reader.read_all("dim_player", "name_lookups")
    resolved = styles.resolve_styles(
        dim_player, reader.read_optional("style_feeds"), name_lookups
    )
    audit_log = styles.finalize_styles(resolved).audit
    return audit_log.selectExpr(
        "player_id", "source", "full_name", "old_style", "new_style"
    )


def clean_player_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise the player dimension's raw text into join keys, style labels, typed dates and nulls."""
    dim_player, name_lookups = TableReader(spark, source).read_all(
        "dim_player", "name_lookups"
    )
    return cleaning.clean_player_columns(dim_player, name_lookups)


def batting_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each known player's batting position in every innings."""
    balls, dim_player = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_player"
    )
    return roles.compute_batting_positions(balls, dim_player)


def role_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the batting position and bowling workload features used to infer each player's role."""
    balls, dim_player = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_player"
    )
    return roles.role_features(balls, dim_player)


def export_role_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return role features for the players in the scorers' exports, which reference them by ID or by name."""
    workspace = Workspace.temporary(spark, source)
    balls = add_delivery_seq(conform_delivery_exports(workspace).rows)
    return roles.role_features(balls, workspace.inputs.read("dim_player")).filter(
        "matches > 0"
    )


def role_rule_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the accuracy of each inferred role and confidence level, measured on players with a known role."""
    return roles.evaluate_role_rules(
        *TableReader(spark, source).read_all("ball_by_ball", "dim_player")
    )


def infer_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return a proposed role and confidence level for each player without a role."""
    return jobs.infer_roles(Workspace.temporary(spark, source)).rows


def apply_inferred_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's role before and after applying the inferred roles."""
    return jobs.apply_inferred_roles(Workspace.temporary(spark, source)).rows


def enrich_dimension_in_passes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the player dimension after all five enrichment passes."""
    return jobs.enrich_dimension_in_passes(Workspace.temporary(spark, source)).rows


def trace_dimension_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every value changed by the five enrichment passes, with the pass that changed it."""
    workspace = Workspace.temporary(spark, source)
    jobs.enrich_dimension_in_passes(workspace)
    return jobs.trace_dimension_changes(workspace).rows


def learn_player_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a role for everyone who has played, using a model trained on players with a known role."""
    return learning.learn_player_roles(Workspace.temporary(spark, source)).rows


def build_profile_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each linked player in each match with their profile version as of the match date."""
    return profiles.build_profile_history(Workspace.temporary(spark, source)).rows


def estimate_source_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Return every value claimed by a provider or the dimension, with its confidence score and source reliability."""
    return profiles.estimate_source_reliability(Workspace.temporary(spark, source)).rows
