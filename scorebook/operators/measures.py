"""Dashboard measures: precomputed cubes, filtered queries and approximate aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import rates
from scorebook.functions.scoring import INNINGS
from scorebook.functions.sql import matching_labels, to_named_columns, totals
from scorebook.operators import records, teams
from scorebook.operators.facts import build_innings_context, with_match_columns
from scorebook.operators.joins import Filter, plan_match_filters, look_up, unfiltered
from scorebook.operators.links import build_match_links, with_player_id
from scorebook.operators.players import MILESTONE_AGGS

WICKET_HAUL_AGGS = {
    "four_wickets": "count_if(wickets = 4)",
    "five_wickets": "count_if(wickets >= 5)",
}
_BOWLING_RATES = (
    f"{rates.BOWLING_AVERAGE} AS average",
    f"{rates.ECONOMY} AS economy",
    f"{rates.BOWLING_STRIKE_RATE} AS strike_rate",
)

# 2**14 registers give a standard error of 0.8%, in at most 16 kB per sketch.
HLL_PRECISION_BITS = 14
# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2_000


def _grain_expr(**dimensions: str) -> str:
    """Return a SQL expression listing the dimensions that a cube or rollup row is grouped by."""
    labels_expr = matching_labels(
        **{label: f"grouping({name}) = 0" for label, name in dimensions.items()}
    )
    return f"coalesce(nullif(array_join({labels_expr}, ','), ''), 'all')"


def build_batting_cube(
    balls: DataFrame,
    matches: DataFrame,
    dimensions: Sequence[str] = ("format", "season", "event_name"),
) -> DataFrame:
    """Aggregate batting measures for every subset of the match columns in ``dimensions``.

    Each match belongs to exactly one cell, so even the match count is additive and the cube can be
    built from pre-aggregated cells instead of from the innings.
    """
    output_aggs = {
        "innings": "count(*)",
        **totals("runs", "fours", "sixes"),
        **MILESTONE_AGGS,
    }
    match_aggs = {
        "matches": "1L",
        **output_aggs,
        **totals("balls_faced"),
        "dismissals": "count_if(dismissed)",
    }
    sum_aggs = to_named_columns(**totals(*match_aggs))
    per_match = (
        records.batter_innings(balls)
        .groupBy("match_id")
        .agg(*to_named_columns(**match_aggs))
    )
    cells = (
        with_match_columns(per_match, matches, dimensions)
        .groupBy(*dimensions)
        .agg(*sum_aggs)
    )
    cube = cells.cube(*dimensions).agg(
        *to_named_columns(grain=_grain_expr(**{name: name for name in dimensions})),
        *sum_aggs,
    )
    return cube.selectExpr(
        "grain",
        *dimensions,
        "matches",
        *output_aggs,
        f"{rates.STRIKE_RATE} AS strike_rate",
        f"{rates.BATTING_AVERAGE} AS average",
    )


def build_bowling_cube(
    balls: DataFrame, matches: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate bowling measures for linked players: overall, by player, by format and by both."""
    bowler_innings = with_match_columns(
        with_player_id(records.bowler_innings(balls), links, "bowler"),
        matches,
        ["format"],
    )
    aggs = {
        "grain": _grain_expr(player="player_id", format="format"),
        "matches": "count(DISTINCT match_id)",
        **totals("wickets", "runs_conceded", "legal_balls"),
        **WICKET_HAUL_AGGS,
    }
    cube = bowler_innings.cube("player_id", "format").agg(*to_named_columns(**aggs))
    return cube.selectExpr(
        "grain",
        "player_id",
        "format",
        "matches",
        "wickets",
        *WICKET_HAUL_AGGS,
        *_BOWLING_RATES,
    )


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. None disables a filter; a list keeps only its values and never matches null."""

    players: Sequence[int] | None = None
    teams: Sequence[str] | None = None
    formats: Sequence[str] | None = None
    tournaments: Sequence[str] | None = None
    seasons: Sequence[str] | None = None
    matches: Sequence[int] | None = None
    season_years: tuple[int, int] | None = None
    """Inclusive range of season start years."""

    def of_deliveries(self, balls: DataFrame) -> DataFrame:
        """Filter deliveries by batting team and match. Both predicates are pushed down to the scan."""
        return _filter_by_allowed_values(
            balls, batting_team=self.teams, match_id=self.matches
        )

    def links_of(self, people: DataFrame) -> DataFrame:
        """Return the links for the selected players and matches."""
        return _filter_by_allowed_values(
            build_match_links(people), player_id=self.players, match_id=self.matches
        )

    def of_matches(self, matches: DataFrame) -> DataFrame:
        """Filter matches by ID, format, tournament and season."""
        context_filters = {
            "format": self.formats,
            "event_name": self.tournaments,
            "season": self.seasons,
        }
        selected = _filter_by_allowed_values(
            matches, match_id=self.matches, **context_filters
        )
        if self.season_years:
            start_year = F.expr(
                "try_cast(regexp_extract(season, '^[0-9]{4}', 0) AS INT)"
            )
            selected = selected.filter(start_year.between(*self.season_years))
        return selected

    @property
    def has_context(self) -> bool:
        """Whether a format, tournament or season filter is set."""
        return any(
            values is not None
            for values in (
                self.formats,
                self.tournaments,
                self.seasons,
                self.season_years,
            )
        )

    def match_filters(self, matches: DataFrame) -> tuple[Filter, Filter]:
        """Return the pre-aggregation and post-aggregation filters for format, tournament and season."""
        return (
            plan_match_filters(self.of_matches(matches))
            if self.has_context
            else (unfiltered, unfiltered)
        )


def _filter_by_allowed_values(
    rows: DataFrame, **values_by_column: Sequence | None
) -> DataFrame:
    for name, values in values_by_column.items():
        if values is not None:
            rows = rows.filter(F.col(name).isin(list(values)))
    return rows


def find_most_active_team(
    balls: DataFrame, matches: DataFrame, selection: Selection
) -> str | None:
    """Return the team that faced the most deliveries in the selected matches, or None if no team batted."""
    pre_filter, post_filter = selection.match_filters(matches)
    deliveries = pre_filter(
        selection.of_deliveries(balls).filter("batting_team IS NOT NULL")
    )
    per_match = post_filter(deliveries.groupBy("match_id", "batting_team").count())
    per_team = per_match.groupBy("batting_team").agg(
        *to_named_columns(deliveries="sum(count)")
    )
    top_row = per_team.orderBy(F.desc("deliveries"), "batting_team").first()
    return top_row.batting_team if top_row else None


def selected_batting(
    balls: DataFrame, matches: DataFrame, people: DataFrame, selection: Selection
) -> DataFrame:
    """Aggregate batting measures per linked player and team for a dashboard selection."""
    pre_filter, post_filter = selection.match_filters(matches)
    batter_innings = post_filter(
        records.innings_batting(pre_filter(selection.of_deliveries(balls)))
    )
    return (
        with_player_id(batter_innings, selection.links_of(pre_filter(people)), "batter")
        .groupBy("player_id", *to_named_columns(team="batting_team"))
        .agg(
            *to_named_columns(
                matches="count(DISTINCT match_id)",
                **totals("runs", "balls_faced"),
                **MILESTONE_AGGS,
            )
        )
        .selectExpr("*", f"{rates.STRIKE_RATE} AS strike_rate")
    )


def selected_bowling(
    balls: DataFrame, matches: DataFrame, people: DataFrame, selection: Selection
) -> DataFrame:
    """Aggregate bowling measures per linked player and bowling team for a dashboard selection."""
    pre_filter, post_filter = selection.match_filters(matches)
    balls = pre_filter(_filter_by_allowed_values(balls, match_id=selection.matches))
    innings_context = _filter_by_allowed_values(
        build_innings_context(balls, matches), bowling_team=selection.teams
    )
    selected_innings = post_filter(innings_context).selectExpr(
        *INNINGS, "bowling_team AS team"
    )
    bowler_innings = look_up(
        records.bowler_innings(balls), selected_innings, INNINGS, "inner"
    )
    aggs = {
        "matches": "count(DISTINCT match_id)",
        **totals("legal_balls", "runs_conceded", "wickets"),
        **WICKET_HAUL_AGGS,
    }
    linked = with_player_id(
        bowler_innings, selection.links_of(pre_filter(people)), "bowler"
    )
    return (
        linked.groupBy("player_id", "team")
        .agg(*to_named_columns(**aggs))
        .selectExpr("*", *_BOWLING_RATES)
    )


def selected_teams(
    balls: DataFrame, matches: DataFrame, people: DataFrame | None, selection: Selection
) -> DataFrame:
    """Aggregate team measures over the selected matches.

    The team filter selects output rows and never drops the opponents' deliveries. The player filter
    keeps matches that list a selected player; ``people`` is only required when that filter is set.
    """
    selected_matches = selection.of_matches(matches)
    if selection.players is not None:
        selected_matches = selected_matches.join(
            selection.links_of(people), "match_id", "left_semi"
        )
    pre_filter = (
        plan_match_filters(selected_matches)[0]
        if selection.has_context or selection.players is not None
        else unfiltered
    )
    team_matches = teams.team_matches(
        pre_filter(_filter_by_allowed_values(balls, match_id=selection.matches)),
        selected_matches,
    )
    return teams.figures_by(
        _filter_by_allowed_values(team_matches, team=selection.teams)
    )


def estimate_distinct_matchups(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate distinct batters, bowlers and matchups per format and season, with rollups.

    Rollups merge the per-season HyperLogLog sketches, so a name in several seasons counts once.
    Names are hashed first because sketches ignore empty strings.
    """
    cols_by_metric = {
        "batters": "batter",
        "bowlers": "bowler",
        "matchups": "batter, bowler",
    }
    sketch_aggs = {
        name: f"hll_sketch_agg(xxhash64({cols}), {HLL_PRECISION_BITS})"
        for name, cols in cols_by_metric.items()
    }
    estimate_aggs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in cols_by_metric
    }
    matchups = (
        balls.filter("batter IS NOT NULL AND bowler IS NOT NULL")
        .groupBy("match_id", "batter", "bowler")
        .count()
    )
    return (
        with_match_columns(matchups, matches, ["format", "season"])
        .groupBy("format", "season")
        .agg(*to_named_columns(deliveries="sum(count)", **sketch_aggs))
        .rollup("format", "season")
        .agg(
            *to_named_columns(
                grain=_grain_expr(format="format", season="season"),
                **totals("deliveries"),
                **estimate_aggs,
            )
        )
        .selectExpr("grain", "format", "season", "deliveries", *cols_by_metric)
    )


def estimate_score_percentiles(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of individual scores per format and innings."""
    scores = (
        balls.filter("batter IS NOT NULL")
        .groupBy(*INNINGS, "batter")
        .agg(*to_named_columns(runs=records.BATTING_AGGS["runs"]))
    )
    quantiles_expr = (
        f"approx_percentile(runs, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        with_match_columns(scores, matches, ["format"])
        .groupBy("format", "innings_no")
        .agg(
            *to_named_columns(
                scores="count(*)", max_score="max(runs)", quantiles=quantiles_expr
            )
        )
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )
