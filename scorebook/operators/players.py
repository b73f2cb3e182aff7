"""Player marts: career stats by any dimension, rolling form, matchups and profile cards.

Throughout this module, ``lines`` is the output of ``facts.build_player_innings`` plus any extra grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorebook.functions import rates, scoring
from scorebook.functions.sql import to_named_columns, total, totals
from scorebook.operators import records
from scorebook.operators.facts import (
    EXTRAS_COLUMNS,
    PLAYER_MATCH_KEY,
    with_match_columns,
)
from scorebook.operators.joins import look_up, union_by_name
from scorebook.operators.links import with_player_id
from scorebook.operators.ordering import Series, with_running_columns

FORM_WINDOW_MATCHES = 5

CAREER_AGGS = {
    "matches": "count(DISTINCT match_id)",
    **totals("runs", "balls_faced"),
    "dismissals": "count_if(dismissed)",
    **totals("legal_balls", "runs_conceded", "wickets"),
}
CAREER_RATES = (
    f"{rates.BATTING_AVERAGE} AS batting_average",
    f"{rates.STRIKE_RATE} AS strike_rate",
    f"{rates.BOWLING_AVERAGE} AS bowling_average",
    f"{rates.ECONOMY} AS economy",
)
MILESTONE_AGGS = {
    "fifties": "count_if(runs BETWEEN 50 AND 99)",
    "hundreds": "count_if(runs >= 100)",
}
MATCHUP_KEY = ("batter_id", "bowler_id")
MATCHUP_RATES = (
    f"{rates.ratio('runs', 'balls', per=100)} AS strike_rate",
    f"{rates.BATTING_AVERAGE} AS average",
)


def figures_by(lines: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate batting and bowling stats by player and ``dimensions``, keeping null dimension values."""
    player_stats = lines.groupBy("player_id", *dimensions).agg(
        *to_named_columns(**CAREER_AGGS)
    )
    return player_stats.selectExpr("*", *CAREER_RATES)


def career_summary(lines: DataFrame) -> DataFrame:
    """Return each player's career stats, including boundaries, fifties and hundreds."""
    batting_aggs = {**totals("fours", "sixes"), **MILESTONE_AGGS}
    career_stats = lines.groupBy("player_id").agg(
        *to_named_columns(**CAREER_AGGS, **batting_aggs)
    )
    return career_stats.selectExpr(
        "player_id", *CAREER_AGGS, *CAREER_RATES, *batting_aggs
    )


def with_last_match_and_extras(
    careers: DataFrame, lines: DataFrame, bowling: DataFrame
) -> DataFrame:
    """Add each player's last match date and total extras, summed from per-match ``bowling`` rows, to ``careers``."""
    last_match_dates = lines.groupBy("player_id").agg(
        *to_named_columns(last_match_date="max(match_date)")
    )
    extras_aggs = totals("extras_conceded", *EXTRAS_COLUMNS)
    extras = bowling.groupBy("player_id").agg(*to_named_columns(**extras_aggs))
    return (
        careers.join(last_match_dates, "player_id", "left")
        .join(extras, "player_id", "left")
        .fillna(0, list(extras_aggs))
    )


def build_profile_cards(players: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every player's attributes with their career totals, best score and best bowling figures."""
    career_aggs = {name: CAREER_AGGS[name] for name in ("matches", "runs", "wickets")}
    best_figures_expr = (
        "max(if(batted, NULL, struct(wickets, -runs_conceded AS runs_saved)))"
    )
    careers = lines.groupBy("player_id").agg(
        *to_named_columns(**career_aggs, best_score="max(runs)", best=best_figures_expr)
    )
    attributes = (
        "full_name",
        "country",
        "date_of_birth",
        "role",
        "batting_style",
        "bowling_style",
        "photo_url",
    )
    return players.join(careers, "player_id", "left").selectExpr(
        "player_id",
        *attributes,
        *(f"coalesce({name}, 0) AS {name}" for name in career_aggs),
        "best_score",
        "best.wickets AS best_wickets",
        "-best.runs_saved AS best_conceded",
    )


def batter_vs_bowler(balls: DataFrame, links: DataFrame) -> DataFrame:
    """Return the career record of each linked batter against each linked bowler."""
    return aggregate_career_matchups(match_duels(balls, links))


def match_duels(balls: DataFrame, links: DataFrame) -> DataFrame:
    """Return per-match stats for linked batters against linked bowlers, with one row per pair of source names."""
    aggs = {
        **records.BATTING_AGGS,
        "dismissals": f"count_if({scoring.IS_BOWLER_WICKET} AND player_out = batter)",
    }
    matchups = balls.groupBy("match_id", "batter", "bowler").agg(
        *to_named_columns(**aggs)
    )
    linked = with_player_id(
        with_player_id(matchups, links, "batter", "batter_id"),
        links,
        "bowler",
        "bowler_id",
    )
    return linked.selectExpr("match_id", *MATCHUP_KEY, *aggs)


def aggregate_career_matchups(matchups: DataFrame) -> DataFrame:
    """Roll up :func:`match_duels` to career totals per batter and bowler."""
    aggs = {
        "balls": total("balls_faced"),
        **totals("runs", "fours", "sixes", "dismissals"),
    }
    return (
        matchups.groupBy(*MATCHUP_KEY)
        .agg(*to_named_columns(matches=CAREER_AGGS["matches"], **aggs))
        .selectExpr("*", *MATCHUP_RATES)
    )


def batting_form(
    lines: DataFrame,
    matches: DataFrame | None = None,
    span: int = FORM_WINDOW_MATCHES,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute rolling runs, average and strike rate over each player's last ``span`` matches batted in."""
    form = _compute_rolling_form(
        lines.filter("batted"),
        matches,
        ("runs", "balls_faced", "dismissals"),
        span,
        sized_by,
    )
    return form.selectExpr(
        *PLAYER_MATCH_KEY,
        "match_date",
        "int(match_no) AS match_no",
        "runs",
        "form_runs",
        f"{rates.ratio('form_runs', 'form_dismissals')} AS form_average",
        f"{rates.ratio('form_runs', 'form_balls_faced', per=100)} AS form_strike_rate",
    )


def bowling_form(
    lines: DataFrame,
    matches: DataFrame | None = None,
    span: int = FORM_WINDOW_MATCHES,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute rolling wickets, economy and average over each player's last ``span`` matches bowled in."""
    measures = ("legal_balls", "runs_conceded", "wickets")
    return _compute_rolling_form(
        lines.filter("NOT batted"), matches, measures, span, sized_by
    ).selectExpr(
        *PLAYER_MATCH_KEY,
        "match_date",
        "int(match_no) AS match_no",
        *measures,
        "form_wickets",
        f"{rates.ratio('form_runs_conceded', 'form_legal_balls', per=rates.BALLS_PER_OVER)} AS form_economy",
        f"{rates.ratio('form_runs_conceded', 'form_wickets')} AS form_average",
    )


def _compute_rolling_form(
    lines: DataFrame,
    matches: DataFrame | None,
    measures: Sequence[str],
    span: int,
    sized_by: DataFrame | None,
) -> DataFrame:
    """Compute rolling sums of ``measures`` per player. ``matches`` is optional if ``lines`` has ``match_date``.

    Pass the link table as ``sized_by`` to detect oversized player partitions without scanning the deliveries twice.
    """
    aggs = to_named_columns(**{name: CAREER_AGGS[name] for name in measures})
    if matches is None:
        per_match = lines.groupBy(*PLAYER_MATCH_KEY, "match_date").agg(*aggs)
    else:
        per_match = with_match_columns(
            lines.groupBy(*PLAYER_MATCH_KEY).agg(*aggs), matches, ["match_date"]
        )
    form_spec = Series(
        ["player_id"],
        ["match_date", "match_id"],
        position="match_no",
        totals={f"form_{name}": name for name in measures},
        span=span,
    )
    return with_running_columns(per_match, ["player_id"], form_spec, sized_by=sized_by)


def appearances(balls: DataFrame) -> DataFrame:
    """Aggregate ``runs``, ``balls_faced`` and ``balls_bowled`` by match and batter or bowler name."""
    batting = balls.selectExpr(
        "match_id",
        "batter AS name",
        "runs_batter AS runs",
        "1 AS balls_faced",
        "0 AS balls_bowled",
    )
    combined = batting.union(
        balls.selectExpr("match_id", "bowler", "0", "0", "1")
    ).filter("name IS NOT NULL")
    return combined.groupBy("match_id", "name").agg(
        *to_named_columns(**totals("runs", "balls_faced", "balls_bowled"))
    )


def compute_participation(balls: DataFrame, links: DataFrame) -> DataFrame:
    """Count each linked player's balls as striker, non-striker and bowler in every match they took part in."""
    role_columns = {
        "balls_faced": "batter",
        "balls_backing_up": "non_striker",
        "balls_bowled": "bowler",
    }
    counts_by_name = union_by_name(
        balls.groupBy("match_id", *to_named_columns(name=role_col)).agg(
            *to_named_columns(**{count_col: "count(*)"})
        )
        for count_col, role_col in role_columns.items()
    )
    return (
        with_player_id(counts_by_name, links, "name")
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(*to_named_columns(**totals(*role_columns)))
    )


def get_dated_appearances(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every match in which a ``short_name`` batted or bowled, with the match date if known."""
    return with_match_columns(
        appearances(balls).selectExpr("match_id", "name AS short_name"),
        matches,
        ["match_date"],
    )


def compute_career_spans(players: DataFrame, dated_appearances: DataFrame) -> DataFrame:
    """Return each player's first date, last date and match count from :func:`get_dated_appearances`.

    All three are null for players with no appearances. The join key is the short name alone, so
    players who share a short name are each credited with all of its matches.
    """
    span_aggs = {
        "career_start": "min(match_date)",
        "career_end": "max(match_date)",
        "dataset_matches": "count(*)",
    }
    player_names = players.selectExpr("player_id", "display_name", "short_name")
    career_spans = dated_appearances.groupBy("short_name").agg(
        *to_named_columns(**span_aggs)
    )
    return look_up(player_names, career_spans, "short_name").selectExpr(
        *player_names.columns, *span_aggs
    )


def player_totals(match_appearances: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate :func:`appearances` into matches, runs and balls bowled per player, resolving names with ``links``."""
    aggs = to_named_columns(
        matches=CAREER_AGGS["matches"], runs="sum(runs)", balls="sum(balls_bowled)"
    )
    return (
        with_player_id(match_appearances, links, "name").groupBy("player_id").agg(*aggs)
    )


def diff_player_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the players whose :func:`player_totals` changed, with both values. Missing totals default to zero."""
    measures = ("matches", "runs", "balls")
    joined = before.alias("before").join(after.alias("after"), "player_id", "full")
    value_exprs = [
        f"coalesce({snapshot}.{name}, 0) AS {name}_{snapshot}"
        for name in measures
        for snapshot in ("before", "after")
    ]
    has_changed = " OR ".join(f"{name}_before != {name}_after" for name in measures)
    return joined.selectExpr("player_id", *value_exprs).filter(has_changed)
