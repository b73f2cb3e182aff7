"""Jobs that compute match and team results."""

from functools import partial

from scorebook.operators import results, teams
from scorebook.operators.profiling import count_rows_by
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize


def build_match_results(workspace: Workspace) -> JobResult:
    """Write each match's result, winner and margin, derived from its deliveries and the latest umpire report."""
    balls, matches, match_reports = workspace.inputs.read_all(
        "ball_by_ball", "dim_match", "match_reports"
    )
    match_results = results.match_results(
        matches, results.compute_innings_scores(balls), match_reports
    )
    stored = workspace.publish_unique("match_results", match_results, ["match_id"])
    return JobResult(
        stored,
        reports={"results": lambda: count_rows_by(stored, "result", "margin_type")},
    )


def build_team_results(workspace: Workspace) -> JobResult:
    """Write the match results, plus copies of the team and head-to-head marts with win, loss and other outcome counts."""
    balls, matches = workspace.inputs.read_all("ball_by_ball", "dim_match")
    results_by_opponent, team_matches = workspace.side_by_side(
        lambda: materialize(
            results.aggregate_results_by_opponent(build_match_results(workspace).rows)
        ),
        lambda: materialize(teams.team_matches(balls, matches)),
    )
    outcome_counts = results.roll_up_team_results(results_by_opponent)
    marts = {
        "team_summary_with_results": (teams.figures_by(team_matches), ["team"]),
        "head_to_head_with_results": (
            teams.head_to_head(team_matches),
            ["team", "opponent"],
        ),
    }

    def write_mart_with_results(table: str) -> None:
        mart, join_keys = marts[table]
        outcomes = outcome_counts.filter(
            outcome_counts["grain"] == ",".join(join_keys)
        ).select(*join_keys, *results.OUTCOME_AGGS)
        workspace.store.write(table, mart.join(outcomes, join_keys))

    workspace.side_by_side(
        *(partial(write_mart_with_results, table) for table in marts)
    )
    return JobResult(outcome_counts)
