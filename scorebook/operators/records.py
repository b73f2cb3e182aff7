"""Aggregate deliveries into overs, innings and the record tables.

Names are matched exactly and deliveries are not deduplicated; see
:func:`scorebook.operators.validation.check_deliveries` to filter out duplicates first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scorebook.functions import scoring
from scorebook.functions.rates import BALLS_PER_OVER, STRIKE_RATE, round_two_decimals
from scorebook.functions.scoring import INNINGS, OVER, PLAYING_ORDER
from scorebook.functions.sql import to_named_columns, total, totals
from scorebook.operators.joins import union_by_name
from scorebook.operators.ordering import Series, with_running_columns

MILESTONES = (50, 100)

BATTING_AGGS = {
    "runs": total("runs_batter"),
    "balls_faced": "count(*)",
    "fours": "count_if(runs_batter = 4)",
    "sixes": "count_if(runs_batter = 6)",
}
BOWLING = {
    "legal_balls": f"count_if({scoring.IS_LEGAL})",
    "runs_conceded": total(scoring.INNINGS_RUNS_CONCEDED),
    "wickets": f"count_if({scoring.IS_BOWLER_WICKET})",
    "extras_conceded": total(f"{scoring.WIDES} + {scoring.NO_BALLS}"),
}

_BATTER_SCORE_SERIES = Series(
    (*INNINGS, "batter"),
    PLAYING_ORDER,
    totals={"cum_runs": scoring.BAT_RUNS, "cum_balls": "int(faced)"},
)


def classify_deliveries(balls: DataFrame) -> DataFrame:
    """Evaluate the scoring rules for each delivery, one column per rule."""
    return balls.selectExpr(
        "delivery_seq",
        f"{scoring.IS_LEGAL} AS legal",
        f"{scoring.IS_FACED} AS faced",
        f"{scoring.IS_DOT} AS dot",
        f"int({scoring.INNINGS_RUNS_CONCEDED}) AS innings_charge",
        f"int({scoring.OVER_RUNS_CONCEDED}) AS over_charge",
        f"{scoring.IS_BOWLER_WICKET} AS bowler_wicket",
        f"int({scoring.WIDES}) AS wides",
        f"{scoring.NO_BALLS} AS noballs",
        f"int({scoring.BYES}) AS byes",
        f"int({scoring.LEG_BYES}) AS legbyes",
        f"int({scoring.PENALTY}) AS penalty",
    )


def innings_batting(balls: DataFrame, *, wides_are_faced: bool = True) -> DataFrame:
    """Compute runs, balls, boundaries and strike rate per innings, team and batter. Null grouping keys are kept."""
    aggs = (
        BATTING_AGGS
        if wides_are_faced
        else {**BATTING_AGGS, "balls_faced": f"count_if({scoring.IS_FACED})"}
    )
    batting_stats = balls.groupBy(*INNINGS, "batting_team", "batter").agg(
        *to_named_columns(**aggs)
    )
    return batting_stats.selectExpr(
        "*", f"{round_two_decimals(STRIKE_RATE)} AS strike_rate"
    )


def innings_bowling(
    balls: DataFrame, *, runs_conceded_expr: str = scoring.INNINGS_RUNS_CONCEDED
) -> DataFrame:
    """Aggregate wickets and runs conceded by innings and bowler, including null bowlers."""
    aggs = to_named_columns(
        wickets=BOWLING["wickets"], runs_conceded=total(runs_conceded_expr)
    )
    return balls.groupBy(*INNINGS, "bowler").agg(*aggs)


def batter_innings(balls: DataFrame, *, with_team: bool = False) -> DataFrame:
    """Return one row per innings and non-null batter, with batting stats and ``dismissed`` and ``duck`` flags.

    The non-striker can be dismissed, so dismissals are keyed by ``player_out`` and unioned with the
    batter's own deliveries for a single aggregation. Batters who were never on strike are excluded.
    ``with_team`` adds ``logged_team``, the minimum ``batting_team`` across the batter's own deliveries.
    """
    team_cols = ["batting_team"] if with_team else []
    on_strike = balls.filter("batter IS NOT NULL").selectExpr("*", "1 AS on_strike")
    dismissals = balls.filter("player_out IS NOT NULL").selectExpr(
        *INNINGS,
        *team_cols,
        "player_out AS batter",
        f"{scoring.IS_BATTER_OUT} AS ends_innings",
        f"{scoring.IS_DUCK_ELIGIBLE} AS can_make_duck",
    )
    aggs = {
        **BATTING_AGGS,
        "balls_faced": "count(on_strike)",
        "endings": "count_if(ends_innings)",
        "duck_endings": "count_if(can_make_duck)",
    }
    logged_team_expr = (
        "min(if(balls_faced > 0, batting_team, NULL))" if with_team else None
    )
    batting_stats = _aggregate_by_innings(
        union_by_name([on_strike, dismissals]), "batter", aggs, logged_team_expr
    ).filter("balls_faced > 0")
    flag_exprs = "endings > 0 AS dismissed", "duck_endings > 0 AND runs = 0 AS duck"
    return batting_stats.selectExpr("*", *flag_exprs).drop("endings", "duck_endings")


def bowler_innings(
    balls: DataFrame,
    *,
    is_legal: str = scoring.IS_LEGAL,
    with_team: bool = False,
    **more: str,
) -> DataFrame:
    """Return one row per innings and non-null bowler, with bowling stats and any additional sums in ``more``.

    ``with_team`` adds ``logged_team``, the minimum ``batting_team`` across the bowler's deliveries.
    """
    aggs = {**BOWLING, "legal_balls": f"count_if({is_legal})", **more}
    return _aggregate_by_innings(
        balls.filter("bowler IS NOT NULL"),
        "bowler",
        aggs,
        "min(batting_team)" if with_team else None,
    )


def _aggregate_by_innings(
    df: DataFrame,
    player_col: str,
    aggs: Mapping[str, str],
    logged_team_expr: str | None,
) -> DataFrame:
    """Compute the additive ``aggs`` per innings and ``player_col``.

    Aggregating a string makes Spark sort the whole input, so ``logged_team`` is computed after pre-aggregation.
    """
    if logged_team_expr is None:
        return df.groupBy(*INNINGS, player_col).agg(*to_named_columns(**aggs))
    by_team = df.groupBy(*INNINGS, player_col, "batting_team").agg(
        *to_named_columns(**aggs)
    )
    return by_team.groupBy(*INNINGS, player_col).agg(
        *to_named_columns(**totals(*aggs), logged_team=logged_team_expr)
    )


def find_ducks(balls: DataFrame) -> DataFrame:
    """Return the innings in which a batter was dismissed without scoring."""
    return (
        batter_innings(balls).filter("duck").selectExpr(*INNINGS, "batter", "1 AS duck")
    )


def not_outs(balls: DataFrame, overs: DataFrame | None = None) -> DataFrame:
    """Return the innings in which a batter finished not out.

    If ``overs`` from :func:`aggregate_batter_overs` is provided, only dismissals are read from ``balls``.
    """
    key_cols = [*INNINGS, "batter"]
    batted = (
        (balls if overs is None else overs)
        .filter("batter IS NOT NULL")
        .selectExpr(*key_cols, "false AS is_out")
    )
    dismissals = balls.filter(
        f"player_out IS NOT NULL AND {scoring.IS_BATTER_OUT}"
    ).selectExpr(*INNINGS, "player_out", "true")
    innings = (
        batted.union(dismissals)
        .groupBy(*key_cols)
        .agg(*to_named_columns(is_out="max(is_out)"))
    )
    return innings.filter("NOT is_out").selectExpr(*key_cols, "1 AS not_out")


def dot_balls(balls: DataFrame) -> DataFrame:
    """Count dot balls per match and bowler, including zero counts."""
    return balls.groupBy("match_id", "bowler").agg(
        *to_named_columns(dot_balls=f"count_if({scoring.IS_DOT})")
    )


def aggregate_bowler_overs(balls: DataFrame) -> DataFrame:
    """Aggregate legal balls and runs conceded by over and bowler. Null grouping keys are kept."""
    aggs = to_named_columns(
        legal_balls=BOWLING["legal_balls"],
        runs_conceded=total(scoring.OVER_RUNS_CONCEDED),
    )
    return balls.groupBy(*OVER, "bowler").agg(*aggs)


def maidens(overs: DataFrame) -> DataFrame:
    """Count maidens per match and bowler from :func:`aggregate_bowler_overs`. Partial overs do not count."""
    is_maiden = f"legal_balls >= {BALLS_PER_OVER} AND runs_conceded = 0"
    return overs.groupBy("match_id", "bowler").agg(
        *to_named_columns(maidens=f"count_if({is_maiden})")
    )


def bowler_runs_by_over(overs: DataFrame) -> DataFrame:
    """Return runs conceded per non-null over and bowler from :func:`aggregate_bowler_overs`."""
    return overs.filter("over_no IS NOT NULL AND bowler IS NOT NULL").drop(
        "legal_balls"
    )


def aggregate_batter_overs(balls: DataFrame) -> DataFrame:
    """Aggregate runs off the bat and row counts by over and batter. Null grouping keys are kept.

    ``gains`` is the run total excluding negative values.
    """
    aggs = to_named_columns(
        runs_in_over=BATTING_AGGS["runs"],
        gains=total("greatest(runs_batter, 0)"),
        row_count="count(*)",
    )
    return balls.groupBy(*OVER, "batter").agg(*aggs)


def batter_runs_by_over(overs: DataFrame) -> DataFrame:
    """Return runs off the bat per non-null over and batter from :func:`aggregate_batter_overs`."""
    return overs.filter("over_no IS NOT NULL AND batter IS NOT NULL").select(
        *OVER, "batter", "runs_in_over"
    )


def compute_batting_progress(balls: DataFrame) -> DataFrame:
    """Compute each delivery's sequence number in its innings and the striker's cumulative runs and balls faced."""
    innings_seq_spec = Series(INNINGS, PLAYING_ORDER, position="innings_seq")
    return with_running_columns(
        _select_batter_deliveries(balls),
        INNINGS,
        innings_seq_spec,
        _BATTER_SCORE_SERIES,
    ).selectExpr(
        "delivery_seq",
        *INNINGS,
        "batter",
        "int(innings_seq) AS innings_seq",
        "nvl2(batter, cum_runs, NULL) AS cum_runs",
        "nvl2(batter, cum_balls, NULL) AS cum_balls",
    )


def compute_balls_to_milestones(
    balls: DataFrame,
    milestones: Sequence[int] = MILESTONES,
    overs: DataFrame | None = None,
) -> DataFrame:
    """Count the balls faced, excluding wides, to reach each milestone (``mark``) per innings and batter.

    Only the few innings with enough runs are sorted into playing order. They are identified from
    ``overs``, the output of :func:`aggregate_batter_overs`, if provided.
    """
    key_cols = [*INNINGS, "batter"]
    run_increments = (
        balls.selectExpr("*", "runs_batter AS gains") if overs is None else overs
    )
    run_totals = (
        run_increments.filter("gains > 0")
        .groupBy(*key_cols)
        .agg(*to_named_columns(**totals("gains")))
    )
    candidates = _select_batter_deliveries(balls).join(
        run_totals.filter(f"gains >= {min(milestones):d}"), key_cols, "left_semi"
    )
    running_scores = with_running_columns(
        candidates, INNINGS, _BATTER_SCORE_SERIES, sized_by=run_increments
    )
    reached = (
        running_scores.filter(f"cum_runs >= {min(milestones):d}")
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{milestone:d}' for milestone in milestones)})) AS mark",
        )
        .filter("cum_runs >= mark")
    )
    # cum_balls never decreases, so its minimum is the count when the milestone was first reached.
    return reached.groupBy(*INNINGS, "batter", "mark").agg(
        *to_named_columns(balls="min(cum_balls)")
    )


def _select_batter_deliveries(balls: DataFrame) -> DataFrame:
    return balls.selectExpr(
        *INNINGS,
        *PLAYING_ORDER,
        "batter",
        "runs_batter",
        f"{scoring.IS_FACED} AS faced",
    )
