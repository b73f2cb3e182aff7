"""Leaderboards of cricket records. Ties are broken by the record's key, so rankings are deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import INNINGS, OVER
from scorebook.functions.sql import to_named_columns
from scorebook.operators import records
from scorebook.operators.joins import union_by_name
from scorebook.operators.ordering import top_n, top_n_per_group

LONG_LEADERBOARD_SIZE = 20
SHORT_LEADERBOARD_SIZE = 10


def top_scores(balls: DataFrame, limit: int = LONG_LEADERBOARD_SIZE) -> DataFrame:
    """Return the highest individual scores in an innings."""
    sort_order = [
        F.desc("runs"),
        *map(F.asc_nulls_last, (*INNINGS, "batting_team", "batter")),
    ]
    return top_n(records.innings_batting(balls), sort_order, limit)


def rank_bowling_figures(
    balls: DataFrame, limit: int = LONG_LEADERBOARD_SIZE
) -> DataFrame:
    """Rank bowling figures in an innings by most wickets, then fewest runs conceded."""
    sort_order = [
        F.desc("wickets"),
        *map(F.asc_nulls_last, ("runs_conceded", *INNINGS, "bowler")),
    ]
    return top_n(records.innings_bowling(balls), sort_order, limit)


def rank_career_leaders(balls: DataFrame) -> DataFrame:
    """Rank player names by career maidens, ducks and not-outs, with one leaderboard for each."""
    bowlers = (
        records.maidens(
            records.aggregate_bowler_overs(balls.filter("bowler IS NOT NULL"))
        )
        .groupBy(*to_named_columns(player="bowler"))
        .agg(*to_named_columns(board="'maidens'", total="sum(maidens)"))
    )
    batters = (
        records.batter_innings(balls)
        .groupBy(*to_named_columns(player="batter"))
        .agg(
            *to_named_columns(
                ducks="count_if(duck)", not_outs="count_if(NOT dismissed)"
            )
        )
        .selectExpr(
            "player", "stack(2, 'ducks', ducks, 'not_outs', not_outs) AS (board, total)"
        )
    )
    career_totals = union_by_name([bowlers, batters]).filter("total > 0")
    return (
        top_n_per_group(
            career_totals, ["board"], ["total DESC", "player"], LONG_LEADERBOARD_SIZE
        )
        .filter(f"board != 'not_outs' OR rank <= {SHORT_LEADERBOARD_SIZE}")
        .selectExpr("board", "rank", "player", "total")
    )


def rank_record_leaders(balls: DataFrame) -> DataFrame:
    """Rank the fastest fifties and hundreds, most runs scored and conceded in an over, and most dot balls in a match."""
    milestones = records.compute_balls_to_milestones(balls).selectExpr(
        "concat('fastest_', mark) AS board",
        *INNINGS,
        "batter AS player",
        "balls AS value",
    )
    batter_overs = records.batter_runs_by_over(
        records.aggregate_batter_overs(balls)
    ).toDF(*OVER, "player", "value")
    bowler_overs = records.bowler_runs_by_over(
        records.aggregate_bowler_overs(balls)
    ).toDF(*OVER, "player", "value")
    dot_balls = records.dot_balls(balls.filter("bowler IS NOT NULL")).toDF(
        "match_id", "player", "value"
    )
    leaderboards = [
        top_n_per_group(
            milestones, ["board"], ["value", *INNINGS, "player"], SHORT_LEADERBOARD_SIZE
        ),
        _rank_by_value("batter_over", batter_overs, SHORT_LEADERBOARD_SIZE),
        _rank_by_value("bowler_over", bowler_overs, SHORT_LEADERBOARD_SIZE),
        _rank_by_value("dot_balls", dot_balls, LONG_LEADERBOARD_SIZE),
    ]
    return union_by_name(leaderboards).selectExpr(
        "board", "rank", *OVER, "player", "value"
    )


def _rank_by_value(leaderboard_name: str, entries: DataFrame, limit: int) -> DataFrame:
    key_columns = [name for name in entries.columns if name != "value"]
    return top_n(
        entries, [F.desc("value"), *map(F.asc, key_columns)], limit
    ).withColumn("board", F.lit(leaderboard_name))
