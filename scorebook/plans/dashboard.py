"""Jobs that build the dashboard's lookup dimensions and evaluate its filter selections."""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from scorebook.operators import facts, lookups, measures, records, selections
from scorebook.operators.links import build_match_links
from scorebook.operators.profiling import count_rows_by
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize
from scorebook.sources.inbox import read_images

SELECTION_CELLS_TABLE = "selection_cells"

_SELECTION_QUERIES = {
    "batting": measures.selected_batting,
    "bowling": measures.selected_bowling,
    "teams": measures.selected_teams,
}


def build_country_flags(
    workspace: Workspace, *, flag_url: str = lookups.FLAG_URL_TEMPLATE
) -> JobResult:
    """Write the country dimension with each flag embedded as text."""
    sources = workspace.side_by_side(
        partial(workspace.inputs.read, "dim_player", ["country"]),
        partial(workspace.inputs.read, "name_lookups"),
        partial(read_images, workspace.inputs),
    )
    flags = workspace.store.write(
        "country_flags", lookups.country_flags(*sources, flag_url)
    )
    return JobResult(
        flags,
        reports={
            "statuses": lambda: count_rows_by(flags, "status"),
            "countries_not_ok": lambda: flags.filter("status != 'OK'").selectExpr(
                "country", "country_code", "status"
            ),
        },
    )


def build_team_logos(
    workspace: Workspace, *, flag_url: str = lookups.FLAG_URL_TEMPLATE
) -> JobResult:
    """Write the team dimension with each logo embedded as text, and the list of missing logos."""
    matches, name_lookups, images = workspace.side_by_side(
        partial(workspace.inputs.read, "dim_match", ["team1", "team2"]),
        partial(workspace.inputs.read, "name_lookups"),
        partial(read_images, workspace.inputs),
    )
    resolved_logos = lookups.team_logos(
        lookups.team_names(matches), name_lookups, images, flag_url
    )
    logos = workspace.store.write("team_logos", resolved_logos)
    pending_logos = logos.filter("status = 'LOGO_PENDING'").selectExpr(
        "team", "logo_type"
    )
    workspace.store.write("team_logos_pending", pending_logos, "csv")

    def find_unused_files() -> DataFrame:
        logo_index = lookups.flag_orphans(
            lookups.build_logo_index(images), logos.selectExpr("team"), name_lookups
        )
        return logo_index.filter("orphan").selectExpr("file_name")

    return JobResult(
        logos,
        reports={
            "statuses": lambda: count_rows_by(logos, "status"),
            "logo_types": lambda: count_rows_by(logos, "logo_type"),
            "unused_logo_files": find_unused_files,
        },
    )


def answer_selection(
    workspace: Workspace,
    *,
    about: Literal["batting", "bowling", "teams"] = "batting",
    player_ids: list[int] | None = None,
    team_names: list[str] | None = None,
    formats: list[str] | None = None,
    tournaments: list[str] | None = None,
    seasons: list[str] | None = None,
    match_ids: list[int] | None = None,
) -> JobResult:
    """Write the batting, bowling or team measures for any combination of the dashboard's six filters."""
    balls, matches = workspace.inputs.read_all("ball_by_ball", "dim_match")
    people = (
        None
        if about == "teams" and player_ids is None
        else workspace.inputs.read("match_people")
    )
    filters = measures.Selection(
        player_ids, team_names, formats, tournaments, seasons, match_ids
    )
    return JobResult(
        workspace.store.write(
            f"selected_{about}",
            _SELECTION_QUERIES[about](balls, matches, people, filters),
        )
    )


def build_selection_cells(workspace: Workspace) -> JobResult:
    """Write the pre-aggregated cells that ``serve_dashboard_selections`` queries. Rerun when the match data changes."""
    balls, matches, people = workspace.inputs.read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    innings_context, links = workspace.side_by_side(
        lambda: materialize(facts.build_innings_context(balls, matches)),
        lambda: materialize(build_match_links(people)),
    )
    batting = facts.fact_batting(records.batter_innings(balls), innings_context, links)
    bowling = facts.fact_bowling(records.bowler_innings(balls), innings_context, links)
    aggregates = selections.selection_cells(batting, bowling)
    staged = workspace.store.stage(
        SELECTION_CELLS_TABLE, aggregates, partition_by=["level"]
    )
    cells = workspace.store.publish(staged).rows
    return JobResult(cells, reports={"levels": lambda: count_rows_by(cells, "level")})


def serve_dashboard_selections(workspace: Workspace) -> JobResult:
    """Evaluate each row of the ``selections`` Parquet table against the stored cells, without scanning deliveries.

    Filters come from the optional array columns ``player_ids``, ``teams``, ``formats``, ``tournaments``,
    ``seasons`` and ``match_ids``; other columns are passed through. No stored table is modified.
    """
    requests = workspace.inputs.read_as_stored("selections")
    results = materialize(
        selections.evaluate_selections(
            workspace.store.read(SELECTION_CELLS_TABLE), requests
        )
    )
    return JobResult(results, reports={"answers": lambda: results})
