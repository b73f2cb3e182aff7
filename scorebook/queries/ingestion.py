"""Batch and streaming ingestion queries over the received files."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import ingestion as jobs
from scorebook.plans import merging
from scorebook.plans.workspace import Workspace
from scorebook.sources.tables import Source
from scorebook.streaming import jobs as streams


def ingest_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per match, from its latest parseable document."""
    return jobs.ingest_matches(Workspace.temporary(spark, source)).rows


def ingest_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per delivery in playing order, from each match's latest parseable document."""
    return jobs.ingest_deliveries(Workspace.temporary(spark, source)).rows


def conform_delivery_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records from all usable CSV exports, conformed to a single typed schema."""
    return jobs.conform_delivery_exports(Workspace.temporary(spark, source)).rows


def build_match_uuid_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return the people listed in each match document, with the number of players sharing each name."""
    return jobs.build_match_uuid_map(Workspace.temporary(spark, source)).rows


def preview_match_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deliveries and values that differ between each stored match and its latest document."""
    return merging.preview_match_corrections(Workspace.temporary(spark, source)).rows


def upsert_match_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the documents into the stored tables and return every match with its merge outcome."""
    return merging.upsert_match_corrections(
        Workspace.temporary(spark, source), skip_linking=True
    ).rows


def rebuild_from_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return career totals per registry identity, built only from the match documents."""
    return jobs.rebuild_from_documents(Workspace.temporary(spark, source)).rows


def stream_match_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all received files and return each match's totals."""
    return streams.stream_match_documents(Workspace.temporary(spark, source)).rows


def stream_innings_scoreboard(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all deliveries, deduplicating resent ones, and return the score for each innings."""
    return streams.stream_innings_scoreboard(Workspace.temporary(spark, source)).rows


def stream_provider_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all profile fetches and return the best available profile per external ID."""
    return streams.stream_provider_profiles(Workspace.temporary(spark, source)).rows


def stream_tournament_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all received files and return each tournament's run and wicket leaderboards."""
    return streams.stream_tournament_leaders(Workspace.temporary(spark, source)).rows
