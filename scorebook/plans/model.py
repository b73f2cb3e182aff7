"""Jobs that build the marts of the analytical model and publish them for the dashboard."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from scorebook.operators import competitions, facts, players, teams
from scorebook.operators.checks import enforce, repeated_keys
from scorebook.operators.links import build_match_links, build_safe_crosswalk
from scorebook.operators.repeats import find_duplicate_candidates
from scorebook.plans.facts import store_facts, sum_innings
from scorebook.plans.merging import update_identity_map, upsert_match_corrections
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize, side_by_side
from scorebook.sources.formats import MAX_SPREADSHEET_ROWS
from scorebook.sources.releases import publish_release, read_release
from scorebook.sources.tables import TableReader

MODEL_NAME = "model"
MODEL_INPUTS = ("ball_by_ball", "dim_match", "match_people", "dim_player")

TableBuilders = dict[str, Callable[[], DataFrame]]


def publish_model(
    workspace: Workspace,
    *,
    extras: bool = False,
    max_rows_per_file: int = MAX_SPREADSHEET_ROWS,
) -> JobResult:
    """Publish the model's 19 tables as a single CSV release and return its manifest.

    If ``extras`` is set, the per-match bowling table includes a breakdown of extras by type.
    """
    builders = get_model_builders(workspace.inputs, extras=extras)
    return JobResult(
        publish_release(workspace.store, MODEL_NAME, builders, max_rows_per_file)
    )


def refresh_model(
    workspace: Workspace, *, max_rows_per_file: int = MAX_SPREADSHEET_ROWS
) -> JobResult:
    """Rebuild the facts and marts from landed documents and identity decisions, and publish a new release.

    Upserts the documents, updates the identity map, and writes both fact tables using its safe
    crosswalk. Each stage's key is checked for uniqueness before the next stage uses it, and the
    release is published atomically, so an interrupted run is safe to retry. The result contains
    the published career summaries, with each player's last match and extras.
    """
    workspace.inputs.require(*MODEL_INPUTS, "identity_decisions")
    upsert_result = upsert_match_corrections(workspace, skip_linking=True)
    balls = workspace.maintained("ball_by_ball")
    matches = workspace.maintained("dim_match")
    dim_player = workspace.inputs.read_whole("dim_player")
    decisions = workspace.inputs.read("identity_decisions")
    tables_by_key = {
        "delivery_seq": find_duplicate_candidates(balls, "delivery_seq"),
        "match_id": matches,
        "player_id": dim_player,
    }
    enforce(
        {
            f"repeated values of {key}": repeated_keys(df, [key])
            for key, df in tables_by_key.items()
        }
    )

    identity_result = update_identity_map(workspace)
    links = materialize(build_safe_crosswalk(identity_result.rows, decisions))
    (player_innings, per_match_builders), match_builders = workspace.side_by_side(
        partial(
            _store_facts_and_get_builders, workspace, balls, matches, links, extras=True
        ),
        partial(_get_match_mart_builders, balls, matches),
    )
    player_builders = (
        per_match_builders
        | _get_career_mart_builders(player_innings)
        | _get_form_trend_builders(player_innings)
    )
    builders = {"dim_player": lambda: dim_player} | match_builders | player_builders
    publish_release(workspace.store, MODEL_NAME, builders, max_rows_per_file)

    read_published = partial(read_release, workspace.store, MODEL_NAME)
    careers = players.with_last_match_and_extras(
        read_published("player_summary"),
        player_innings,
        read_published("player_match_bowling"),
    )
    return JobResult(careers, {**upsert_result.reports, **identity_result.reports})


def build_player_marts(workspace: Workspace) -> JobResult:
    """Write both fact tables, per-match player stats, and career stats overall and by each dimension."""
    balls, matches, people = workspace.inputs.read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    player_innings, per_match_builders = _store_facts_and_get_builders(
        workspace, balls, matches, materialize(build_match_links(people))
    )
    builders = per_match_builders | _get_career_mart_builders(player_innings)
    write_tasks = (
        partial(workspace.store.write, name, build(), derived=True)
        for name, build in builders.items()
    )
    workspace.side_by_side(*write_tasks)
    return JobResult(workspace.store.read("player_summary"))


def get_model_builders(inputs: TableReader, *, extras: bool = False) -> TableBuilders:
    """Return a builder for each of the model's 19 tables.

    Aggregates shared by several tables are materialized once, during this call.
    """
    inputs.require(*MODEL_INPUTS)
    balls, people = inputs.read_all("ball_by_ball", "match_people")
    matches = inputs.read_whole("dim_match")
    dim_player = inputs.read_whole("dim_player")
    links = materialize(build_match_links(people))
    player_innings = facts.with_opponent(
        facts.build_player_innings(balls, links),
        facts.build_innings_context(balls, matches),
    )
    player_innings, match_builders = side_by_side(
        inputs.spark,
        partial(materialize, player_innings),
        partial(_get_match_mart_builders, balls, matches),
    )
    per_match_builders = {
        "player_match_batting": partial(
            facts.player_match_batting, balls, matches, links
        ),
        "player_match_bowling": partial(
            facts.player_match_bowling, balls, matches, links, extras=extras
        ),
    }
    return (
        {"dim_player": lambda: dim_player}
        | match_builders
        | per_match_builders
        | _get_career_mart_builders(player_innings)
        | _get_form_trend_builders(player_innings)
    )


def register_model_views(inputs: TableReader) -> list[str]:
    """Register the model's tables as temporary views for ``spark.sql`` and return the view names."""
    builders = get_model_builders(inputs)
    for name, build in builders.items():
        build().createOrReplaceTempView(name)
    return list(builders)


def _store_facts_and_get_builders(
    workspace: Workspace,
    balls: DataFrame,
    matches: DataFrame,
    links: DataFrame,
    *,
    extras: bool = False,
) -> tuple[DataFrame, TableBuilders]:
    """Write both fact tables and return their linked innings rows, plus per-match builders that avoid rescanning deliveries."""
    innings = sum_innings(workspace, balls, matches)
    return facts.linked_lines(*store_facts(workspace, innings, links)), {
        "player_match_batting": partial(
            facts.batting_per_match, innings.batting, matches, links
        ),
        "player_match_bowling": partial(
            facts.bowling_per_match, innings.bowling, matches, links, extras=extras
        ),
    }


def _get_career_mart_builders(player_innings: DataFrame) -> TableBuilders:
    return {
        "player_summary": partial(players.career_summary, player_innings),
        "player_career_by_format": partial(
            players.figures_by, player_innings, "format"
        ),
        "player_by_season": partial(players.figures_by, player_innings, "season"),
        "player_vs_team": partial(players.figures_by, player_innings, "opponent_team"),
        "player_vs_tournament": partial(
            players.figures_by, player_innings, "event_name"
        ),
    }


def _get_form_trend_builders(player_innings: DataFrame) -> TableBuilders:
    return {
        "batting_form_trend": partial(
            players.batting_form, player_innings, sized_by=player_innings
        ),
        "bowling_form_trend": partial(
            players.bowling_form, player_innings, sized_by=player_innings
        ),
    }


def _get_match_mart_builders(balls: DataFrame, matches: DataFrame) -> TableBuilders:
    match_summary, team_matches = side_by_side(
        balls.sparkSession,
        lambda: materialize(competitions.match_summary(balls, matches)),
        lambda: materialize(teams.team_matches(balls, matches)),
    )
    return {
        "dim_match": lambda: matches,
        "team_summary": partial(teams.figures_by, team_matches),
        "team_vs_tournament": partial(teams.figures_by, team_matches, "event_name"),
        "head_to_head_summary": partial(teams.head_to_head, team_matches),
        "match_summary": lambda: match_summary,
        "tournament_summary": partial(
            competitions.summary_by, match_summary, "event_name"
        ),
        "season_summary": partial(competitions.summary_by, match_summary, "season"),
        "venue_summary": partial(competitions.summary_by, match_summary, "venue"),
        "format_summary": partial(competitions.summary_by, match_summary, "format"),
    }
