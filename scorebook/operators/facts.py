"""Batting and bowling fact tables: per-innings aggregates with the player id, both teams and match context.

Deliveries are pre-aggregated by name, so the joins process about one row for every twenty balls.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorebook.functions import scoring
from scorebook.functions.rates import (
    BOWLING_STRIKE_RATE,
    ECONOMY,
    STRIKE_RATE,
    round_two_decimals,
)
from scorebook.functions.scoring import INNINGS
from scorebook.functions.sql import to_named_columns, total, totals
from scorebook.operators import records
from scorebook.operators.joins import look_up, disable_broadcast, union_by_name
from scorebook.operators.links import with_player_id
from scorebook.operators.ordering import first_per_key

MATCH_CONTEXT_COLUMNS = ("match_date", "format", "season", "event_name")
PLAYER_MATCH_KEY = ("player_id", "match_id")

EXTRAS_BY_KIND = {
    "wides_conceded": total(scoring.WIDES),
    "noballs_conceded": total(scoring.NO_BALLS),
    "byes": total(scoring.BYES),
    "legbyes": total(scoring.LEG_BYES),
    "penalty": total(scoring.PENALTY),
}
EXTRAS_COLUMNS = (*EXTRAS_BY_KIND, "all_extras")

_ALL_EXTRAS_EXPR = f"{' + '.join(EXTRAS_BY_KIND)} AS all_extras"


@dataclass(frozen=True)
class InningsAggregates:
    """Per-innings tables computed from the same deliveries.

    See :func:`aggregate_batting_innings`, :func:`aggregate_bowling_innings` and :func:`build_innings_context`.
    """

    batting: DataFrame
    bowling: DataFrame
    context: DataFrame


def opponent_expr(team_column: str) -> str:
    """Return a SQL expression for the opponent of ``team_column``; null if it is neither ``team1`` nor ``team2``."""
    return f"CASE {team_column} WHEN team1 THEN team2 WHEN team2 THEN team1 END"


def with_match_columns(
    df: DataFrame, matches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from ``matches`` to ``df``, null where the match is unknown."""
    return df.join(matches.selectExpr("match_id", *columns), "match_id", "left")


def build_innings_context(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the batting team, bowling team and match context for each innings.

    If the deliveries of an innings list several batting teams, the name that sorts first is used.
    """
    candidate_teams = balls.selectExpr(*INNINGS, "batting_team").distinct()
    innings = first_per_key(candidate_teams, INNINGS, ["batting_team NULLS LAST"])
    return with_match_columns(
        innings, matches, ("team1", "team2", *MATCH_CONTEXT_COLUMNS)
    ).selectExpr(
        *INNINGS,
        "batting_team",
        f"{opponent_expr('batting_team')} AS bowling_team",
        *MATCH_CONTEXT_COLUMNS,
    )


def with_innings_context(lines: DataFrame, context: DataFrame) -> DataFrame:
    """Add the :func:`build_innings_context` columns to ``lines``, null where the innings is unknown."""
    return look_up(lines, disable_broadcast(context), INNINGS)


def aggregate_batting_innings(balls: DataFrame) -> DataFrame:
    """Return ``records.batter_innings`` with the columns needed by :func:`fact_batting` and :func:`batting_per_match`."""
    return records.batter_innings(balls, with_team=True)


def aggregate_bowling_innings(balls: DataFrame) -> DataFrame:
    """Return ``records.bowler_innings`` with the columns needed by :func:`fact_bowling` and :func:`bowling_per_match`."""
    return records.bowler_innings(balls, with_team=True, **EXTRAS_BY_KIND)


def fact_batting(lines: DataFrame, context: DataFrame, links: DataFrame) -> DataFrame:
    """Add the player id, if known, and the innings context to every row of ``records.batter_innings``."""
    return with_innings_context(
        with_player_id(lines, links, "batter", keep_unlinked=True), context
    ).selectExpr(
        *INNINGS,
        "batter",
        "player_id",
        "batting_team",
        "bowling_team AS opponent_team",
        *MATCH_CONTEXT_COLUMNS,
        *records.BATTING_AGGS,
        "dismissed",
    )


def fact_bowling(lines: DataFrame, context: DataFrame, links: DataFrame) -> DataFrame:
    """Add the player id, if known, and the innings context to every row of ``records.bowler_innings``."""
    return with_innings_context(
        with_player_id(lines, links, "bowler", keep_unlinked=True), context
    ).selectExpr(
        *INNINGS,
        "bowler",
        "player_id",
        "bowling_team",
        "batting_team AS opponent_team",
        *MATCH_CONTEXT_COLUMNS,
        *records.BOWLING,
    )


def build_team_sheets(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the distinct ``match_id``, ``team`` and ``name`` of everyone who batted or bowled for a known team."""
    names = balls.selectExpr(
        *INNINGS, "stack(2, batter, true, bowler, false) AS (name, batted)"
    )
    with_teams = with_innings_context(
        names.distinct(), build_innings_context(balls, matches)
    )
    return (
        with_teams.selectExpr(
            "match_id", "if(batted, batting_team, bowling_team) AS team", "name"
        )
        .dropna()
        .distinct()
    )


def build_player_innings(
    balls: DataFrame, links: DataFrame, *, keep_unlinked: bool = False
) -> DataFrame:
    """Union the batting and bowling innings of linked players, with ``batted`` flagging the batting rows."""
    batting = records.batter_innings(balls).selectExpr(
        *INNINGS, "batter AS name", "true AS batted", *records.BATTING_AGGS, "dismissed"
    )
    bowling = records.bowler_innings(balls).selectExpr(
        *INNINGS, "bowler AS name", "false AS batted", *records.BOWLING
    )
    return with_player_id(
        union_by_name([batting, bowling]), links, "name", keep_unlinked=keep_unlinked
    )


def with_opponent(lines: DataFrame, context: DataFrame) -> DataFrame:
    """Add the innings context and ``opponent_team`` to the output of :func:`build_player_innings`."""
    opponent_team_expr = "if(batted, bowling_team, batting_team) AS opponent_team"
    return with_innings_context(lines, context).selectExpr("*", opponent_team_expr)


def linked_lines(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Return the same rows as :func:`with_opponent`, built from the two fact tables instead of the deliveries."""
    combined = union_by_name(
        [
            batting.selectExpr("*", "true AS batted"),
            bowling.selectExpr("*", "false AS batted"),
        ]
    )
    return combined.filter("player_id IS NOT NULL")


def player_match_batting(
    balls: DataFrame, matches: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate batting per linked player and match. ``not_out`` counts the unbeaten innings."""
    return batting_per_match(aggregate_batting_innings(balls), matches, links)


def batting_per_match(
    lines: DataFrame, matches: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute :func:`player_match_batting` from :func:`aggregate_batting_innings` instead of the deliveries."""
    batting_aggs = {"batting_team": "min(logged_team)", **totals(*records.BATTING_AGGS)}
    dismissal_aggs = {
        "dismissals": "count_if(dismissed)",
        "not_out": "count_if(NOT dismissed)",
    }
    per_match = (
        with_player_id(lines, links, "batter")
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(*to_named_columns(batter="min(batter)", **batting_aggs, **dismissal_aggs))
    )
    context_columns = ("match_date", "format", "season")
    return with_match_columns(
        per_match, matches, ("team1", "team2", *context_columns)
    ).selectExpr(
        "player_id",
        "batter",
        "match_id",
        *context_columns,
        "batting_team",
        f"{opponent_expr('batting_team')} AS opponent_team",
        *records.BATTING_AGGS,
        f"{round_two_decimals(STRIKE_RATE)} AS strike_rate",
        *dismissal_aggs,
    )


def player_match_bowling(
    balls: DataFrame, matches: DataFrame, links: DataFrame, *, extras: bool = False
) -> DataFrame:
    """Aggregate bowling per linked player and match. ``extras_conceded`` is wides plus no-balls.

    If ``extras`` is set, append the six :func:`compute_extras_breakdown` columns, computed in the same pass.
    """
    # Group by team, since min() on a string column would make Spark sort all deliveries.
    by_name = balls.groupBy(
        "match_id", "bowler", *to_named_columns(logged_team="batting_team")
    )
    return bowling_per_match(
        by_name.agg(*to_named_columns(**records.BOWLING, **EXTRAS_BY_KIND)),
        matches,
        links,
        extras=extras,
    )


def bowling_per_match(
    lines: DataFrame, matches: DataFrame, links: DataFrame, *, extras: bool = False
) -> DataFrame:
    """:func:`player_match_bowling` from :func:`bowling_lines` instead of the deliveries."""
    bowling_aggs = totals(*records.BOWLING, *EXTRAS_BY_KIND)
    per_match = (
        with_player_id(lines, links, "bowler")
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(
            *to_named_columns(
                player="min(bowler)", opponent_team="min(logged_team)", **bowling_aggs
            )
        )
    )
    return with_match_columns(per_match, matches, ("team1", "team2")).selectExpr(
        "player_id",
        "player",
        "match_id",
        f"{opponent_expr('opponent_team')} AS bowling_team",
        "opponent_team",
        "runs_conceded",
        "legal_balls",
        "wickets",
        f"{round_two_decimals(ECONOMY)} AS economy",
        f"{round_two_decimals(BOWLING_STRIKE_RATE)} AS bowling_strike_rate",
        "extras_conceded",
        *((*EXTRAS_BY_KIND, _ALL_EXTRAS_EXPR) if extras else ()),
    )


def compute_extras_breakdown(balls: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sum extras by type per player and match, for the bowlers resolved by ``links.build_safe_crosswalk``."""
    by_name = balls.groupBy("match_id", "bowler").agg(
        *to_named_columns(**EXTRAS_BY_KIND)
    )
    return (
        with_player_id(by_name, crosswalk, "bowler")
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(*to_named_columns(**totals(*EXTRAS_BY_KIND)))
        .selectExpr("*", _ALL_EXTRAS_EXPR)
    )


def with_extras(bowling: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Replace the extras columns of a per-match bowling table, using 0 where ``breakdown`` has no row."""
    without_extras = bowling.drop(*EXTRAS_COLUMNS)
    joined = without_extras.join(
        disable_broadcast(breakdown), list(PLAYER_MATCH_KEY), "left"
    )
    return joined.select(*without_extras.columns, *EXTRAS_COLUMNS).fillna(
        0, EXTRAS_COLUMNS
    )
