"""Team marts. Team names are trimmed but otherwise matched exactly, so a renamed club counts as two teams."""

from pyspark.sql import DataFrame

from scorebook.functions import rates, scoring
from scorebook.functions.sql import to_named_columns, total, totals
from scorebook.functions.text import trim_to_null
from scorebook.operators import records
from scorebook.operators.facts import opponent_expr
from scorebook.operators.joins import union_by_name
from scorebook.operators.links import with_player_id
from scorebook.operators.ordering import top_n_per_group

TOP_PLAYERS_LIMIT = 5

# A team's runs include extras, and its wickets include those that no bowler is credited with.
TEAM_SCORE_AGGS = {
    "deliveries": "count(*)",
    "legal_balls": f"count_if({scoring.IS_LEGAL})",
    "runs": total("runs_total"),
    "wickets": "count_if(wicket = 1)",
}
TEAM_RATES = (f"{rates.STRIKE_RATE} AS strike_rate", f"{rates.ECONOMY} AS economy")
DATE_RANGE_AGGS = {"first_date": "min(match_date)", "last_date": "max(match_date)"}
TRIMMED_TEAMS = (
    f"{trim_to_null('team1')} AS team1",
    f"{trim_to_null('team2')} AS team2",
)
EXPLODE_TEAMS_EXPR = """inline(array_distinct(array(
    struct(team1 AS team, team2 AS opponent), struct(team2 AS team, team1 AS opponent))))"""

_MATCH_COLUMNS = ("match_id", "match_date", "format", "season", "venue", "event_name")


def team_matches(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per team and match with the totals scored and conceded (0 if there are no deliveries).

    A team counts as bowling whenever another named team bats. ``opponent_runs`` and
    ``opponent_wickets`` count only the deliveries in which the listed ``opponent`` batted.
    """
    scores = (
        balls.groupBy("match_id", "batting_team")
        .agg(*to_named_columns(**TEAM_SCORE_AGGS))
        .selectExpr(
            "match_id",
            f"{trim_to_null('batting_team')} AS batting_team",
            *TEAM_SCORE_AGGS,
        )
    )
    is_batting = "batting_team = team"
    is_bowling = "batting_team != team"
    is_opponent_batting = "batting_team = opponent"
    aggs = {
        "runs": total(f"if({is_batting}, runs, 0)"),
        "balls_faced": total(f"if({is_batting}, deliveries, 0)"),
        "wickets_lost": total(f"if({is_batting}, wickets, 0)"),
        "runs_conceded": total(f"if({is_bowling}, runs, 0)"),
        "legal_balls": total(f"if({is_bowling}, legal_balls, 0)"),
        "wickets_taken": total(f"if({is_bowling}, wickets, 0)"),
        "opponent_runs": total(f"if({is_opponent_batting}, runs, 0)"),
        "opponent_wickets": total(f"if({is_opponent_batting}, wickets, 0)"),
    }
    return (
        matches.selectExpr(*_MATCH_COLUMNS, *TRIMMED_TEAMS)
        .join(scores, "match_id", "left")
        .selectExpr("*", EXPLODE_TEAMS_EXPR)
        .filter("team IS NOT NULL")
        .groupBy(*_MATCH_COLUMNS, "team", "opponent")
        .agg(*to_named_columns(**aggs))
    )


def figures_by(played: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate the output of :func:`team_matches` by team and any additional ``dimensions``."""
    sum_aggs = totals(
        "runs", "balls_faced", "wickets_taken", "runs_conceded", "legal_balls"
    )
    team_totals = played.groupBy("team", *dimensions).agg(
        *to_named_columns(matches="count(*)", **sum_aggs)
    )
    return team_totals.selectExpr("*", *TEAM_RATES)


def head_to_head(played: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate stats per team and opponent, in both directions. Wins and losses are in ``results``."""
    aggs = {
        "meetings": "count(*)",
        **DATE_RANGE_AGGS,
        "runs_for": total("runs"),
        "runs_against": total("opponent_runs"),
        "wickets_lost": total("wickets_lost"),
        "wickets_taken": total("opponent_wickets"),
    }
    return (
        played.filter("team != opponent")
        .groupBy("team", "opponent", *dimensions)
        .agg(*to_named_columns(**aggs))
    )


def recent_matches(played: DataFrame, limit: int = TOP_PLAYERS_LIMIT) -> DataFrame:
    """Return each team's latest matches, with runs and wickets for and against."""
    return top_n_per_group(
        played, ["team"], ["match_date DESC NULLS LAST", "match_id DESC"], limit
    ).selectExpr(
        "team",
        "rank",
        "match_id",
        "match_date",
        "format",
        "venue",
        "opponent",
        "runs AS runs_for",
        "wickets_lost",
        "runs_conceded AS runs_against",
        "wickets_taken",
    )


def rank_top_players(
    balls: DataFrame,
    matches: DataFrame,
    links: DataFrame,
    limit: int = TOP_PLAYERS_LIMIT,
) -> DataFrame:
    """Rank each team's top run scorers and wicket takers."""
    batter_runs = (
        balls.filter("runs_batter != 0")
        .groupBy("match_id", "batting_team", "batter")
        .agg(*to_named_columns(total=records.BATTING_AGGS["runs"]))
        .selectExpr(
            "'batting' AS board", "match_id", "batting_team", "batter AS name", "total"
        )
    )
    bowler_wickets = (
        balls.filter(scoring.IS_BOWLER_WICKET)
        .groupBy("match_id", "batting_team", "bowler")
        .agg(*to_named_columns(total="count(*)"))
        .join(matches.selectExpr("match_id", *TRIMMED_TEAMS), "match_id")
        .selectExpr(
            "'bowling' AS board",
            "match_id",
            "batting_team",
            "bowler AS name",
            "total",
            "team1",
            "team2",
        )
    )
    batting_team_expr = trim_to_null("batting_team")
    team_expr = f"if(board = 'batting', {batting_team_expr}, {opponent_expr(batting_team_expr)})"
    player_totals = (
        with_player_id(union_by_name([batter_runs, bowler_wickets]), links, "name")
        .groupBy(*to_named_columns(team=team_expr), "board", "player_id")
        .agg(*to_named_columns(total="sum(total)"))
        .filter("team IS NOT NULL AND total > 0")
    )
    top_players = top_n_per_group(
        player_totals, ["team", "board"], ["total DESC", "player_id"], limit
    )
    return top_players.selectExpr("team", "board", "rank", "player_id", "total")
