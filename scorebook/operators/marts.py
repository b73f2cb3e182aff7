"""Mart definitions that support incremental updates from changed matches only.

Every count in a mart, including the match count, is additive across matches. A mart is therefore
updated by adding the aggregates for the new state of the changed matches, subtracting those for the
old state, and recomputing its rates. First and last dates and distinct team counts are not additive,
so their marts are rolled up from finer-grained marts that count matches per date and per team.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from scorebook.functions.rates import RUN_RATE
from scorebook.functions.sql import to_named_columns, quote, totals
from scorebook.operators import competitions, facts, players, teams
from scorebook.operators.joins import union_by_name
from scorebook.operators.profiling import unpivot_expr

FramesByName = Mapping[str, DataFrame]

_COMPETITION_DIMENSIONS = {
    "tournament_summary": "event_name",
    "season_summary": "season",
    "venue_summary": "venue",
    "format_summary": "format",
}
_SCORE_COLUMNS = ("runs", "wickets", "legal_balls")
# Candidate source columns for each headline metric; the first one present in a mart is used.
_HEADLINE_METRICS = {
    "matches": ("matches", "meetings"),
    "runs": ("runs", "runs_for"),
    "wickets": ("wickets", "wickets_taken", "dismissals"),
}


def build_match_tables(
    balls: DataFrame,
    matches: DataFrame,
    links: DataFrame,
    innings: facts.InningsAggregates,
) -> FramesByName:
    """Build the match-level tables, in which every row belongs to a single match."""
    return {
        "fact_batting": facts.fact_batting(innings.batting, innings.context, links),
        "fact_bowling": facts.fact_bowling(innings.bowling, innings.context, links),
        "player_match_batting": facts.batting_per_match(
            innings.batting, matches, links
        ),
        "player_match_bowling": facts.bowling_per_match(
            innings.bowling, matches, links
        ),
        "match_summary": competitions.match_summary(balls, matches),
        "team_matches": teams.team_matches(balls, matches),
        "match_duels": players.match_duels(balls, links),
    }


def lines_of(tables: FramesByName) -> DataFrame:
    """Return the batting and bowling rows of linked players from the output of :func:`build_match_tables`."""
    return facts.linked_lines(tables["fact_batting"], tables["fact_bowling"])


def apply_deltas(
    stored: DataFrame, added: DataFrame, removed: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute ``stored + added - removed`` for the bigint columns, by ``key``. Null is a valid key value.

    The first of those columns counts a row's source records, so the row is dropped when it reaches 0.
    """
    count_cols = [
        name for name, dtype in added.dtypes if dtype == "bigint" and name not in key
    ]
    negated = removed.selectExpr(*key, *(f"-{name} AS {name}" for name in count_cols))
    return (
        union_by_name([stored, added, negated])
        .groupBy(*key)
        .agg(*to_named_columns(**totals(*count_cols)))
        .filter(f"{count_cols[0]} != 0")
    )


@dataclass(frozen=True)
class Mart:
    """A table with one row per ``key``, built from other tables by ``summarise``. ``rates`` defines its double columns."""

    key: Sequence[str]
    summarise: Callable[[FramesByName], DataFrame]
    rates: Sequence[str] = ()


def _define_career_mart(dimension: str) -> Mart:
    key = "player_id", dimension
    return Mart(
        key,
        lambda tables: players.figures_by(lines_of(tables), dimension),
        players.CAREER_RATES,
    )


def _define_team_mart(*dimensions: str) -> Mart:
    key = "team", *dimensions
    return Mart(
        key,
        lambda tables: teams.figures_by(tables["team_matches"], *dimensions),
        teams.TEAM_RATES,
    )


def _aggregate_head_to_head_by_date(tables: FramesByName) -> DataFrame:
    return teams.head_to_head(tables["team_matches"], "match_date").drop(
        *teams.DATE_RANGE_AGGS
    )


def _roll_up_head_to_head(tables: FramesByName) -> DataFrame:
    sum_aggs = totals("runs_for", "runs_against", "wickets_lost", "wickets_taken")
    aggs = to_named_columns(**totals("meetings"), **teams.DATE_RANGE_AGGS, **sum_aggs)
    return tables["meeting_days"].groupBy("team", "opponent").agg(*aggs)


def _build_competition_partials(tables: FramesByName) -> DataFrame:
    """Pre-aggregate matches by date (with scores) and by team, for each of the four competition dimensions."""
    summary = tables["match_summary"]
    dimensions_expr = unpivot_expr(list(_COMPETITION_DIMENSIONS.values()), "dimension")
    date_rows = summary.selectExpr(
        dimensions_expr, "match_date", "1L AS matches", *_SCORE_COLUMNS
    )
    team_rows = summary.selectExpr(dimensions_expr, *teams.TRIMMED_TEAMS).selectExpr(
        "*", "explode(array(team1, team2)) AS team"
    )
    aggs = to_named_columns(entries="count(*)", **totals("matches", *_SCORE_COLUMNS))
    return (
        union_by_name([date_rows, team_rows])
        .groupBy("dimension", "value", "match_date", "team")
        .agg(*aggs)
    )


def _roll_up_competition(dimension: str, tables: FramesByName) -> DataFrame:
    partials = tables["competition_parts"].filter(f"dimension = {quote(dimension)}")
    aggs = to_named_columns(
        **totals("matches"),
        teams="count(team)",
        **teams.DATE_RANGE_AGGS,
        **totals(*_SCORE_COLUMNS),
    )
    return (
        partials.groupBy(*to_named_columns(**{dimension: "value"}))
        .agg(*aggs)
        .selectExpr("*", f"{RUN_RATE} AS run_rate")
    )


# Marts that are sums over the match tables, grouped by the column their storage is partitioned on.
ADDITIVE_MARTS: dict[str | None, dict[str, Mart]] = {
    "player_id": {
        "player_summary": Mart(
            ["player_id"],
            lambda tables: players.career_summary(lines_of(tables)),
            players.CAREER_RATES,
        ),
        "player_career_by_format": _define_career_mart("format"),
        "player_by_season": _define_career_mart("season"),
        "player_vs_team": _define_career_mart("opponent_team"),
        "player_vs_tournament": _define_career_mart("event_name"),
    },
    "batter_id": {
        "batter_vs_bowler": Mart(
            players.MATCHUP_KEY,
            lambda tables: players.aggregate_career_matchups(tables["match_duels"]),
            players.MATCHUP_RATES,
        ),
    },
    None: {
        "team_summary": _define_team_mart(),
        "team_vs_tournament": _define_team_mart("event_name"),
        "meeting_days": Mart(
            ["team", "opponent", "match_date"], _aggregate_head_to_head_by_date
        ),
        "competition_parts": Mart(
            ["dimension", "value", "match_date", "team"], _build_competition_partials
        ),
    },
}
# Marts rolled up from the intermediate meeting_days and competition_parts marts.
ROLLUP_MARTS = {
    "head_to_head_summary": Mart(["team", "opponent"], _roll_up_head_to_head),
    **{
        name: Mart([dimension], partial(_roll_up_competition, dimension))
        for name, dimension in _COMPETITION_DIMENSIONS.items()
    },
}
# Key columns of every consumer-facing mart; intermediate marts are excluded.
MART_KEYS = {
    name: mart.key
    for marts in (*ADDITIVE_MARTS.values(), ROLLUP_MARTS)
    for name, mart in marts.items()
    if name not in ("meeting_days", "competition_parts")
}


def find_drifted_rows(
    stored: DataFrame, expected: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys where a ``stored`` mart differs from ``expected``, with the ``fault`` and mismatched ``columns``.

    ``fault`` is ``missing``, ``surplus``, ``repeated`` or ``different``. ``columns`` is only set for ``different``.
    """
    value_cols = [name for name in expected.columns if name not in key]
    values_expr = f"struct({', '.join(value_cols)})"
    combined = union_by_name(
        [
            stored.selectExpr(*key, f"{values_expr} AS held"),
            expected.selectExpr(*key, f"{values_expr} AS due"),
        ]
    )
    paired = combined.groupBy(*key).agg(
        *to_named_columns(copies="count(held)", held="max(held)", due="max(due)")
    )
    fault_expr = """CASE WHEN held IS NULL THEN 'missing' WHEN due IS NULL THEN 'surplus' WHEN copies > 1 THEN 'repeated'
                    WHEN held IS DISTINCT FROM due THEN 'different' END AS fault"""
    mismatched_cols_sql = ", ".join(
        f"if(held.{name} <=> due.{name}, NULL, '{name}')" for name in value_cols
    )
    drifted = paired.selectExpr("*", fault_expr).filter("fault IS NOT NULL")
    return drifted.selectExpr(
        *key,
        "fault",
        f"if(fault = 'different', concat_ws(',', {mismatched_cols_sql}), NULL) AS columns",
    )


def key_to_json_expr(key: Sequence[str]) -> str:
    """Return a SQL expression that serialises ``key`` as JSON, so rows from different marts can share one schema."""
    return f"to_json(struct({', '.join(key)}), map('ignoreNullFields', 'false'))"


def diff_marts(before: FramesByName, after: FramesByName) -> DataFrame:
    """Return every inserted, deleted or updated mart row, with its headline metrics and their deltas."""

    def diff_mart(mart_name: str, key: Sequence[str]) -> DataFrame:
        exact_cols = [
            column
            for column, dtype in after[mart_name].dtypes
            if dtype != "double" and column not in key
        ]
        headline_cols = {
            label: next(filter(exact_cols.__contains__, names))
            for label, names in _HEADLINE_METRICS.items()
        }
        fields = [f"{column} AS {label}" for label, column in headline_cols.items()]
        fields += [
            f"{column} AS other_{column}"
            for column in exact_cols
            if column not in headline_cols.values()
        ]
        values_expr = f"struct({', '.join(fields)})"
        snapshot_aggs = to_named_columns(
            before=f"max(if(is_old, {values_expr}, NULL))",
            after=f"max(if(is_old, NULL, {values_expr}))",
        )
        old_rows = before[mart_name].selectExpr(*key, *exact_cols, "true AS is_old")
        new_rows = after[mart_name].selectExpr(*key, *exact_cols, "false AS is_old")
        # Each snapshot has one row per key, so partial aggregation before the shuffle would only sort and widen the rows.
        paired = (
            old_rows.union(new_rows).repartition(*key).groupBy(*key).agg(*snapshot_aggs)
        )
        first_key, second_key, *_ = *key, "NULL"
        return paired.filter("before IS DISTINCT FROM after").selectExpr(
            f"'{mart_name}' AS mart",
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS action",
            *(f"coalesce(after.{name}, 0) AS {name}" for name in _HEADLINE_METRICS),
            *(
                f"coalesce(after.{name}, 0) - coalesce(before.{name}, 0) AS {name}_change"
                for name in _HEADLINE_METRICS
            ),
        )

    return union_by_name(
        diff_mart(mart_name, key) for mart_name, key in MART_KEYS.items()
    )
