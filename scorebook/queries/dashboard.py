"""Queries for the dashboard's measures, lookup dimensions and published model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import competitions, lookups, measures, selections
from scorebook.operators.links import build_match_links
from scorebook.operators.measures import Selection
from scorebook.plans import dashboard as jobs
from scorebook.plans import marts, model
from scorebook.plans.workspace import Workspace
from scorebook.sources.inbox import read_images
from scorebook.sources.tables import Source, TableReader

# Match filters for the dashboard's default view.
LIMITED_OVERS_FILTERS = Selection(formats=("T20", "ODI"), season_years=(2012, 2023))


def overview_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row of headline totals for the whole dataset."""
    balls, matches, dim_player = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "dim_player"
    )
    return competitions.build_overview(balls, matches, dim_player)


def batting_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return batting measures for every combination of format, season and tournament."""
    balls, matches = TableReader(spark, source).read_all("ball_by_ball", "dim_match")
    return measures.build_batting_cube(balls, matches)


def bowling_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return bowling measures overall, by bowler, by format, and by bowler and format."""
    balls, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    return measures.build_bowling_cube(balls, matches, build_match_links(people))


def sliced_measures(
    spark: SparkSession, source: Source, selection: Selection | None = None
) -> DataFrame:
    """Return batting measures per player and team, filtered by ``selection``.

    Defaults to the dashboard's initial view: the team that batted most in T20 and ODI
    matches in the 2012 to 2023 seasons.
    """
    balls, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    return measures.selected_batting(
        balls, matches, people, selection or _get_default_filters(balls, matches)
    )


def sliced_bowling_measures(
    spark: SparkSession, source: Source, selection: Selection | None = None
) -> DataFrame:
    """Return bowling measures per player and bowling team, with the same default filters as :func:`sliced_measures`."""
    balls, matches, people = TableReader(spark, source).read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    return measures.selected_bowling(
        balls, matches, people, selection or _get_default_filters(balls, matches)
    )


def sliced_team_measures(
    spark: SparkSession, source: Source, selection: Selection = LIMITED_OVERS_FILTERS
) -> DataFrame:
    """Return team measures filtered by ``selection``, which defaults to T20 and ODI matches from 2012 to 2023."""
    reader = TableReader(spark, source)
    people = None if selection.players is None else reader.read("match_people")
    return measures.selected_teams(
        *reader.read_all("ball_by_ball", "dim_match"), people, selection
    )


def serve_dashboard_selections(spark: SparkSession, source: Source) -> DataFrame:
    """Return match, tournament, team and player measures for every match, using pre-aggregated cells."""
    workspace = Workspace.temporary(spark, source)
    page_selections = selections.build_match_page_selections(
        *workspace.inputs.read_all("dim_match", "match_people")
    )
    return selections.evaluate_selections(
        jobs.build_selection_cells(workspace).rows, page_selections
    )


def approx_distinct_matchups(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate distinct counts of batters, bowlers and matchups per format and season, with rollups."""
    balls, matches = TableReader(spark, source).read_all("ball_by_ball", "dim_match")
    return measures.estimate_distinct_matchups(balls, matches)


def approx_score_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate percentiles of individual scores per format and innings."""
    balls, matches = TableReader(spark, source).read_all("ball_by_ball", "dim_match")
    return measures.estimate_score_percentiles(balls, matches)


def build_country_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the players' countries with their flags encoded as text."""
    return jobs.build_country_flags(Workspace.temporary(spark, source)).rows


def build_team_logos(spark: SparkSession, source: Source) -> DataFrame:
    """Return the teams with their logos encoded as text."""
    return jobs.build_team_logos(Workspace.temporary(spark, source)).rows.drop(
        "logo_url"
    )


def logo_file_index(spark: SparkSession, source: Source) -> DataFrame:
    """Index the staged logo files by normalised name and flag those that no team uses."""
    reader = TableReader(spark, source)
    matches, name_lookups = reader.read_all("dim_match", "name_lookups")
    return lookups.flag_orphans(
        lookups.build_logo_index(read_images(reader)),
        lookups.team_names(matches),
        name_lookups,
    )


def publish_model(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the model's 19 tables and return the manifest."""
    return model.publish_model(Workspace.temporary(spark, source)).rows


def refresh_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return the career summaries from a new release that applies the landed documents and identity decisions."""
    return model.refresh_model(Workspace.temporary(spark, source)).rows


def update_marts_incrementally(spark: SparkSession, source: Source) -> DataFrame:
    """Build marts from the stored tables and return the rows changed by landed documents and identity decisions."""
    return marts.update_marts_incrementally(Workspace.temporary(spark, source)).rows


def _get_default_filters(balls: DataFrame, matches: DataFrame) -> Selection:
    team = measures.find_most_active_team(balls, matches, LIMITED_OVERS_FILTERS)
    return replace(LIMITED_OVERS_FILTERS, teams=[] if team is None else [team])
