"""Job that consolidates renamed teams into clubs."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from scorebook.operators import clubs, facts, renames, teams
from scorebook.operators.links import build_match_links
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize


def build_club_summary(
    workspace: Workspace, *, min_similarity: float | None = None
) -> JobResult:
    """Write the team-to-club mapping and each club's stats aggregated across all its names.

    Names are linked through the team aliases and, if ``min_similarity`` is set, when their squad overlap
    meets that threshold. Players also move together when a club disbands, so review the
    ``inferred_renames`` report. The ``circular_renames`` report lists teams whose renames form a cycle.
    """
    balls, matches, lookups = workspace.inputs.read_all(
        "ball_by_ball", "dim_match", "name_lookups"
    )

    def infer_renames() -> DataFrame | None:
        if min_similarity is None:
            return None
        links = build_match_links(workspace.inputs.read("match_people"))
        team_sheets = facts.build_team_sheets(balls, matches)
        min_overlap = Fraction(str(min_similarity))
        rename_candidates = renames.detect_renamed_teams(
            matches, team_sheets, links, lookups, min_overlap.limit_denominator()
        )
        return clubs.infer_successors(materialize(rename_candidates), min_similarity)

    team_matches, successors = workspace.side_by_side(
        partial(materialize, teams.team_matches(balls, matches)),
        lambda: materialize(clubs.resolve_successors(lookups, infer_renames())),
    )
    lineage = workspace.publish_unique(
        "team_lineage", clubs.build_lineages(team_matches, successors), ["team"]
    )
    return JobResult(
        workspace.store.write(
            "club_summary", clubs.aggregate_club_stats(team_matches, lineage)
        ),
        reports={
            "inferred_renames": lambda: successors.filter("basis = 'squad'").drop(
                "basis"
            ),
            "circular_renames": lambda: lineage.filter("basis = 'circular'").select(
                "team"
            ),
        },
    )
