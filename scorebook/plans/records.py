"""Jobs that build the record tables from ball-by-ball data and write them as CSV."""

from functools import partial
from operator import or_

from pyspark.sql import DataFrame

from scorebook.functions.scoring import INNINGS, OVER, PLAYING_ORDER
from scorebook.operators import records
from scorebook.operators.checks import collect_failures, repeated_keys
from scorebook.operators.joins import union_by_name
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize

_BATTER_KEY = (*INNINGS, "batter")
_BOWLER_KEY = ("match_id", "bowler")
_RUN_COLUMNS = ("runs_batter", "runs_extras", "extras_type")

# Output table name for each record type.
RECORD_TABLES = {
    "maidens": "bowler_maidens",
    "not_out": "player_not_outs",
    "fastest_50": "fastest_50",
    "fastest_100": "fastest_100",
    "batter_over": "batter_runs_by_over",
    "bowler_over": "bowler_runs_by_over",
}


def build_innings_batting(workspace: Workspace) -> JobResult:
    """Write batting statistics per batter and innings.

    A batter listed under two teams in one innings would be double-counted downstream. In that case,
    the staged rows are returned for inspection and the published table is left unchanged.
    """
    deliveries_df = workspace.inputs.read(
        "ball_by_ball", (*_BATTER_KEY, "batting_team", "runs_batter")
    )
    staged = workspace.store.stage(
        "player_innings_batting", records.innings_batting(deliveries_df), "csv"
    )
    failures = collect_failures(
        {
            "batters under two teams in one innings": repeated_keys(
                staged.rows, _BATTER_KEY
            )
        }
    )
    if not failures:
        workspace.store.publish(staged)
    return JobResult(staged.rows, refusals=failures)


def build_innings_bowling(workspace: Workspace) -> JobResult:
    """Write wickets and runs conceded per bowler and innings."""
    key_columns = (*INNINGS, "bowler")
    deliveries_df = workspace.inputs.read(
        "ball_by_ball", (*key_columns, *_RUN_COLUMNS, "wicket", "wicket_type")
    )
    return JobResult(
        workspace.publish_unique(
            "player_innings_bowling",
            records.innings_bowling(deliveries_df),
            key_columns,
            "csv",
        )
    )


def build_bowler_dot_balls(workspace: Workspace) -> JobResult:
    """Write dot ball counts per bowler and match."""
    deliveries_df = workspace.inputs.read(
        "ball_by_ball", (*_BOWLER_KEY, "runs_batter", "runs_extras")
    )
    return JobResult(
        workspace.publish_unique(
            "bowler_dot_balls", records.dot_balls(deliveries_df), _BOWLER_KEY, "csv"
        )
    )


def build_bowler_maidens(workspace: Workspace) -> JobResult:
    """Write maiden over counts per bowler and match."""
    deliveries_df = workspace.inputs.read(
        "ball_by_ball", (*OVER, "bowler", *_RUN_COLUMNS)
    )
    maidens_df = records.maidens(records.aggregate_bowler_overs(deliveries_df))
    return JobResult(
        workspace.publish_unique("bowler_maidens", maidens_df, _BOWLER_KEY, "csv")
    )


def build_player_ducks(workspace: Workspace) -> JobResult:
    """Write the innings in which a batter was dismissed without scoring."""
    deliveries_df = workspace.inputs.read(
        "ball_by_ball", (*_BATTER_KEY, "runs_batter", "wicket_type", "player_out")
    )
    return JobResult(
        workspace.publish_unique(
            "player_ducks", records.find_ducks(deliveries_df), _BATTER_KEY, "csv"
        )
    )


def build_record_tables(workspace: Workspace) -> JobResult:
    """Write maidens, not-outs, fastest fifties and hundreds, and runs per over for batters and bowlers.

    The result contains the union of the six tables, with the record type in the ``record`` column.
    """
    columns = (
        *_BATTER_KEY,
        *PLAYING_ORDER,
        "bowler",
        *_RUN_COLUMNS,
        "wicket_type",
        "player_out",
    )
    deliveries_df = workspace.inputs.read("ball_by_ball", columns)

    def write(**tables: DataFrame) -> dict[str, DataFrame]:
        write_tasks = (
            partial(workspace.store.write, RECORD_TABLES[name], df, "csv")
            for name, df in tables.items()
        )
        return dict(zip(tables, workspace.side_by_side(*write_tasks)))

    def build_bowler_tables() -> dict[str, DataFrame]:
        overs_df = materialize(
            records.aggregate_bowler_overs(deliveries_df.filter("bowler IS NOT NULL"))
        )
        return write(
            maidens=records.maidens(overs_df),
            bowler_over=records.bowler_runs_by_over(overs_df),
        )

    def build_milestone_tables(overs_df: DataFrame) -> dict[str, DataFrame]:
        milestones_df = materialize(
            records.compute_balls_to_milestones(deliveries_df, overs=overs_df)
        )
        return write(
            **{
                f"fastest_{milestone}": _select_balls_to_milestone(
                    milestones_df, milestone
                )
                for milestone in records.MILESTONES
            }
        )

    def build_batter_tables() -> dict[str, DataFrame]:
        overs_df = materialize(records.aggregate_batter_overs(deliveries_df))
        write_aggregates = partial(
            write,
            not_out=records.not_outs(deliveries_df, overs_df),
            batter_over=records.batter_runs_by_over(overs_df),
        )
        return or_(
            *workspace.side_by_side(
                partial(build_milestone_tables, overs_df), write_aggregates
            )
        )

    stored = or_(*workspace.side_by_side(build_bowler_tables, build_batter_tables))
    combined_df = union_by_name(
        _label_records(record_type, df) for record_type, df in stored.items()
    )
    return JobResult(
        combined_df.selectExpr("record", *OVER, "player", "value"),
        reports={"repeated_keys": partial(_count_duplicate_keys, stored)},
    )


def _select_balls_to_milestone(milestones_df: DataFrame, milestone: int) -> DataFrame:
    return milestones_df.filter(f"mark = {milestone}").selectExpr(
        *_BATTER_KEY, f"balls AS balls_to_{milestone}"
    )


def _label_records(record_type: str, df: DataFrame) -> DataFrame:
    *key_columns, player_column, value_column = df.columns
    return df.selectExpr(
        f"'{record_type}' AS record",
        *key_columns,
        f"{player_column} AS player",
        f"bigint({value_column}) AS value",
    )


def _count_duplicate_keys(stored: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        repeated_keys(df, df.columns[:-1]).selectExpr(
            f"'{RECORD_TABLES[record_type]}' AS table_name", "count(*) AS repeated_keys"
        )
        for record_type, df in stored.items()
    )
