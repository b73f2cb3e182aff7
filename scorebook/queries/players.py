"""Player facts and marts."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.learning import win_probability
from scorebook.operators import (
    change_points,
    facts,
    intervals,
    players,
    ratings,
    skyline,
)
from scorebook.operators.links import build_match_links
from scorebook.plans import facts as jobs
from scorebook.plans.workspace import Workspace
from scorebook.sources.tables import Source, TableReader


def fact_batting(spark: SparkSession, source: Source) -> DataFrame:
    """Return each batting innings with its dismissal, player id, opponent and match context."""
    return jobs.build_fact_batting(Workspace.temporary(spark, source)).rows


def fact_bowling(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bowling innings with its player id, teams and match context."""
    return jobs.build_fact_bowling(Workspace.temporary(spark, source)).rows


def player_match_batting(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate batting stats per player and match."""
    deliveries, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    return facts.player_match_batting(deliveries, matches, build_match_links(people))


def player_match_bowling(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bowling stats per player and match."""
    deliveries, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    return facts.player_match_bowling(deliveries, matches, build_match_links(people))


def add_bowling_extras_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extras conceded per player and match, broken down by type."""
    return jobs.add_bowling_extras_breakdown(Workspace.temporary(spark, source)).rows


def player_match_bowling_with_extras(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the extras breakdown into the per-match bowling table and return the stored result."""
    workspace = Workspace.temporary(spark, source)
    jobs.add_bowling_extras_breakdown(workspace)
    return workspace.store.read(jobs.BOWLING_TABLE)


def player_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Return every match each player appeared in, even if only as non-striker."""
    deliveries, people = TableReader(spark, source).read_all(
        "ball_by_ball", "match_people"
    )
    return players.compute_participation(deliveries, build_match_links(people))


def build_career_span(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's first match, last match and match count."""
    return jobs.build_career_span(Workspace.temporary(spark, source)).rows


def rebuild_after_identity_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Return before and after totals for players whose totals change under the identity decisions."""
    return jobs.rebuild_after_identity_splits(Workspace.temporary(spark, source)).rows


def player_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate career batting and bowling stats per player."""
    deliveries, people = TableReader(spark, source).read_all(
        "ball_by_ball", "match_people"
    )
    return players.career_summary(
        facts.build_player_innings(deliveries, build_match_links(people))
    )


def player_career_by_format(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stats per player and format."""
    return _aggregate_player_stats_by(TableReader(spark, source), "format")


def player_by_season(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stats per player and season."""
    return _aggregate_player_stats_by(TableReader(spark, source), "season")


def player_vs_tournament(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stats per player and tournament."""
    return _aggregate_player_stats_by(TableReader(spark, source), "event_name")


def player_vs_team(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stats per player and opposing team."""
    deliveries, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    player_innings = facts.build_player_innings(deliveries, build_match_links(people))
    innings_context = facts.build_innings_context(deliveries, matches)
    return players.figures_by(
        facts.with_opponent(player_innings, innings_context), "opponent_team"
    )


def batter_vs_bowler(spark: SparkSession, source: Source) -> DataFrame:
    """Return each batter's career record against every bowler they have faced."""
    deliveries, people = TableReader(spark, source).read_all(
        "ball_by_ball", "match_people"
    )
    return players.batter_vs_bowler(deliveries, build_match_links(people))


def batting_form_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's batting stats over a rolling five-match window."""
    deliveries, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    links = build_match_links(people)
    return players.batting_form(
        facts.build_player_innings(deliveries, links), matches, sized_by=links
    )


def bowling_form_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's bowling stats over a rolling five-match window."""
    deliveries, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    links = build_match_links(people)
    return players.bowling_form(
        facts.build_player_innings(deliveries, links), matches, sized_by=links
    )


def career_phases(spark: SparkSession, source: Source) -> DataFrame:
    """Segment each batting and bowling career into phases of stable form using change point detection."""
    deliveries, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    return change_points.detect_career_phases(
        facts.build_player_innings(deliveries, build_match_links(people)), matches
    )


def measure_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's career averages and rates with 95% confidence intervals, bootstrapped by match."""
    deliveries, people = TableReader(spark, source).read_all(
        "ball_by_ball", "match_people"
    )
    return intervals.compute_confidence_intervals(
        facts.build_player_innings(deliveries, build_match_links(people))
    )


def unbeaten_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the innings and careers in each format that are Pareto-optimal across three metrics."""
    deliveries, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    player_innings = facts.build_player_innings(
        deliveries, build_match_links(people), keep_unlinked=True
    )
    return skyline.find_pareto_optimal_records(
        facts.with_match_columns(player_innings, matches, ["format"])
    )


def player_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's attributes, career totals, highest score and best bowling figures."""
    dim_player, deliveries, people = TableReader(spark, source).read_all(
        "dim_player", "ball_by_ball", "match_people"
    )
    return players.build_profile_cards(
        dim_player, facts.build_player_innings(deliveries, build_match_links(people))
    )


def opponent_adjusted_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute runs per 100 balls for each batter and bowler by format, adjusted for opponent strength."""
    deliveries, matches = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match"
    )
    return ratings.compute_opponent_adjusted_ratings(deliveries, matches)


def win_probability_added(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each batter's and bowler's changes to their team's win probability during chases."""
    reader = TableReader(spark, source)
    deliveries, matches, reports, people = reader.read_all(
        "ball_by_ball", "dim_match", "match_reports", "match_people"
    )
    return win_probability.wins_added(
        win_probability.predict_wins(deliveries, matches, reports),
        deliveries,
        build_match_links(people),
    )


def _aggregate_player_stats_by(reader: TableReader, match_column: str) -> DataFrame:
    deliveries, matches, people = reader.read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    player_innings = facts.build_player_innings(deliveries, build_match_links(people))
    return players.figures_by(
        facts.with_match_columns(player_innings, matches, [match_column]), match_column
    )
