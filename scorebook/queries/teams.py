"""Team, match and competition marts."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.learning import jobs as learning
from scorebook.operators import competitions, facts, phases, renames, teams
from scorebook.operators.links import build_match_links
from scorebook.plans import clubs, results
from scorebook.plans.workspace import Workspace
from scorebook.sources.tables import Source, TableReader


def match_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate innings, runs, wickets, balls, extras and boundaries per match."""
    deliveries, matches = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match"
    )
    return competitions.match_summary(deliveries, matches)


def tournament_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize matches, teams, dates, runs, wickets and run rate per tournament."""
    return competitions.summary_by(match_summary(spark, source), "event_name")


def season_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize matches, teams, dates, runs, wickets and run rate per season."""
    return competitions.summary_by(match_summary(spark, source), "season")


def venue_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize matches, teams, dates, runs, wickets and run rate per venue."""
    return competitions.summary_by(match_summary(spark, source), "venue")


def format_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize matches, teams, dates, runs, wickets and run rate per format."""
    return competitions.summary_by(match_summary(spark, source), "format")


def team_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize matches, runs, wickets, strike rate and economy per team."""
    return teams.figures_by(_load_team_matches(spark, source))


def team_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stats per team and format."""
    return teams.figures_by(_load_team_matches(spark, source), "format")


def team_vs_tournament(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stats per team and tournament."""
    return teams.figures_by(_load_team_matches(spark, source), "event_name")


def phase_scoring(spark: SparkSession, source: Source) -> DataFrame:
    """Compute runs, wickets and run rate per team, limited-overs format and phase (opening, middle, closing)."""
    return phases.compute_phase_scoring(
        *TableReader(spark, source).read_all("ball_by_ball", "dim_match")
    )


def head_to_head_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the head-to-head record of each pair of teams that have met, from each team's perspective."""
    return teams.head_to_head(_load_team_matches(spark, source))


def match_results(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each match's result, winner and margin from its deliveries and the latest umpire report."""
    return results.build_match_results(Workspace.temporary(spark, source)).rows


def team_results(spark: SparkSession, source: Source) -> DataFrame:
    """Count wins, losses, ties, draws and no-results per team and per team-opponent pair."""
    return results.build_team_results(Workspace.temporary(spark, source)).rows


def learn_win_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the chasing team's win probability after each delivery of every limited-overs chase."""
    return learning.learn_win_probability(Workspace.temporary(spark, source)).rows


def recent_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's five most recent matches, with runs and wickets for and against."""
    return teams.recent_matches(_load_team_matches(spark, source))


def team_top_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's top five run scorers and wicket takers."""
    deliveries, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    return teams.rank_top_players(deliveries, matches, build_match_links(people))


def find_renamed_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Find candidate team aliases: teams whose squad reappears under a newer team name."""
    reader = TableReader(spark, source)
    deliveries, matches, people, lookups = reader.read_all(
        "ball_by_ball", "dim_match", "match_people", "name_lookups"
    )
    return renames.detect_renamed_teams(
        matches,
        facts.build_team_sheets(deliveries, matches),
        build_match_links(people),
        lookups,
    )


def build_club_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each club's stats across all of its historical names, resolving team aliases transitively."""
    return clubs.build_club_summary(Workspace.temporary(spark, source)).rows


def _load_team_matches(spark: SparkSession, source: Source) -> DataFrame:
    return teams.team_matches(
        *TableReader(spark, source).read_all("ball_by_ball", "dim_match")
    )
