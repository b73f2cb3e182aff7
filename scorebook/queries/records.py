"""Record tables and leaderboards from the delivery log."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import leaderboards, records
from scorebook.operators.partnerships import compute_partnerships
from scorebook.plans import records as jobs
from scorebook.plans.workspace import Workspace
from scorebook.sources.tables import Source, TableReader


def build_innings_batting(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs, balls, boundaries and strike rate per batter and innings."""
    return jobs.build_innings_batting(Workspace.temporary(spark, source)).rows


def build_innings_bowling(spark: SparkSession, source: Source) -> DataFrame:
    """Return wickets and runs conceded per bowler and innings."""
    return jobs.build_innings_bowling(Workspace.temporary(spark, source)).rows


def build_bowler_dot_balls(spark: SparkSession, source: Source) -> DataFrame:
    """Count dot balls per bowler and match."""
    return jobs.build_bowler_dot_balls(Workspace.temporary(spark, source)).rows


def build_bowler_maidens(spark: SparkSession, source: Source) -> DataFrame:
    """Count maiden overs per bowler and match."""
    return jobs.build_bowler_maidens(Workspace.temporary(spark, source)).rows


def build_player_ducks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the innings in which the batter was dismissed for 0."""
    return jobs.build_player_ducks(Workspace.temporary(spark, source)).rows


def build_record_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return a labelled union of maidens, not-outs, fastest fifties and hundreds, and runs per over."""
    return jobs.build_record_tables(Workspace.temporary(spark, source)).rows


def classify_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the scoring rules to derive each delivery's flags and run attribution."""
    return records.classify_deliveries(TableReader(spark, source).read("ball_by_ball"))


def batting_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the striker's cumulative runs and balls faced after each delivery."""
    return records.compute_batting_progress(
        TableReader(spark, source).read("ball_by_ball")
    )


def batting_partnerships(spark: SparkSession, source: Source) -> DataFrame:
    """Return all partnerships per innings, with each batter's contribution and the score at the fall of the wicket."""
    return compute_partnerships(TableReader(spark, source).read("ball_by_ball"))


def top_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 20 individual innings scores."""
    return leaderboards.top_scores(TableReader(spark, source).read("ball_by_ball"))


def best_bowling(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 20 bowling figures in an innings."""
    return leaderboards.rank_bowling_figures(
        TableReader(spark, source).read("ball_by_ball")
    )


def career_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the player names with the most maidens, ducks and not-outs."""
    return leaderboards.rank_career_leaders(
        TableReader(spark, source).read("ball_by_ball")
    )


def record_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Return single-match records: fastest milestones, best and most expensive overs, and most dot balls."""
    return leaderboards.rank_record_leaders(
        TableReader(spark, source).read("ball_by_ball")
    )
