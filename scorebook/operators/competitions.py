"""Summaries of matches, of groups of matches and of the whole data set."""

from pyspark.sql import DataFrame

from scorebook.functions.rates import RUN_RATE
from scorebook.functions.sql import to_named_columns, total
from scorebook.functions.text import trim_to_null
from scorebook.operators.joins import union_by_name
from scorebook.operators.records import BATTING_AGGS
from scorebook.operators.teams import DATE_RANGE_AGGS, TEAM_SCORE_AGGS

MATCH_TOTALS = {
    "innings": "count(DISTINCT innings_no)",
    "deliveries": TEAM_SCORE_AGGS["deliveries"],
    "legal_balls": TEAM_SCORE_AGGS["legal_balls"],
    "runs": TEAM_SCORE_AGGS["runs"],
    "extras": total("runs_extras"),
    "wickets": TEAM_SCORE_AGGS["wickets"],
    "fours": BATTING_AGGS["fours"],
    "sixes": BATTING_AGGS["sixes"],
}

# Counting teams needs one row per team. Match-level metrics use only side 0 to avoid double counting.
_EXPLODE_TEAMS = f"posexplode(array({trim_to_null('team1')}, {trim_to_null('team2')})) AS (side, team)"
_FIXTURE_COUNTS = {"matches": "count_if(side = 0)", "teams": "count(DISTINCT team)"}


def match_summary(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every match in ``matches`` with its totals, which are 0 if it has no deliveries."""
    match_cols = (
        "match_id",
        "match_date",
        "format",
        "season",
        "venue",
        "team1",
        "team2",
        "event_name",
    )
    totals_df = balls.groupBy("match_id").agg(*to_named_columns(**MATCH_TOTALS))
    return matches.join(totals_df, "match_id", "left").selectExpr(
        *match_cols,
        *(f"coalesce({name}, 0) AS {name}" for name in MATCH_TOTALS),
        f"{RUN_RATE} AS run_rate",
    )


def summary_by(summary: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate the output of :func:`match_summary` by ``dimensions``, including null groups."""
    score_aggs = {
        name: total(f"if(side = 0, {name}, 0)")
        for name in ("runs", "wickets", "legal_balls")
    }
    return (
        summary.selectExpr("*", _EXPLODE_TEAMS)
        .groupBy(*dimensions)
        .agg(*to_named_columns(**_FIXTURE_COUNTS, **DATE_RANGE_AGGS, **score_aggs))
        .selectExpr("*", f"{RUN_RATE} AS run_rate")
    )


def build_overview(
    balls: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Return one row of overall totals, including deliveries whose match is missing from ``matches``."""
    event_aggs = {
        "tournaments": "count(DISTINCT event_name)",
        "venues": "count(DISTINCT venue)",
    }
    delivery_aggs = {
        name: MATCH_TOTALS[name]
        for name in ("deliveries", "runs", "wickets", "fours", "sixes")
    }
    table_totals_df = union_by_name(
        [
            players.agg(*to_named_columns(players="count(*)")),
            matches.selectExpr("*", _EXPLODE_TEAMS).agg(
                *to_named_columns(**_FIXTURE_COUNTS, **event_aggs, **DATE_RANGE_AGGS)
            ),
            balls.agg(*to_named_columns(**delivery_aggs)),
        ]
    )
    return table_totals_df.selectExpr(
        *(f"max({name}) AS {name}" for name in table_totals_df.columns)
    )
