"""Scoring rates adjusted for the strength of the opposition."""

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns, totals
from scorebook.operators.joins import look_up
from scorebook.session import materialize

NUM_ITERATIONS = 10
# Regularisation: adding this many average balls per player shrinks short careers towards the mean.
PRIOR_BALLS = 60
# Iterations within one query plan reuse two shuffles of the matchups, but longer plans take longer to optimise.
ITERATIONS_PER_PLAN = 5


def compute_opponent_adjusted_ratings(
    balls: DataFrame,
    matches: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    prior_balls: int = PRIOR_BALLS,
) -> DataFrame:
    """Compute raw and opponent-adjusted runs per 100 balls for each batter and bowler, by format.

    Runs per ball are modelled as the format mean plus a batter effect and a bowler effect, and the
    two sets of effects are fitted alternately (ridge regression by backfitting). The deliveries are
    scanned once; the iterations only read four numeric columns per batter-bowler matchup.
    """
    matchups = materialize(_aggregate_matchups(balls, matches))
    player_index = materialize(_build_player_index(matchups))
    encoded_matchups = materialize(_encode_matchups(matchups, player_index))
    effect_agg = to_named_columns(
        effect=f"sum(surplus - balls * effect) / (sum(balls) + {prior_balls:d})"
    )

    def fit_effects(
        role: str, opponent_role: str, opponent_effects: DataFrame
    ) -> DataFrame:
        return (
            look_up(encoded_matchups, opponent_effects, opponent_role)
            .groupBy(role)
            .agg(*effect_agg)
        )

    batter_effects = (
        encoded_matchups.selectExpr("*", "0D AS effect")
        .groupBy("batter")
        .agg(*effect_agg)
    )
    for iteration in range(2, num_iterations + 1):
        batter_effects = fit_effects(
            "batter", "bowler", fit_effects("bowler", "batter", batter_effects)
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            batter_effects = materialize(batter_effects)
    effects = batter_effects.union(
        fit_effects("bowler", "batter", batter_effects)
    ).toDF("number", "effect")
    return player_index.join(effects, "number").selectExpr(
        "format",
        "side",
        "player",
        "balls",
        "100 * (runs / balls) AS raw_rate",
        "100 * (mean + effect) AS adjusted_rate",
    )


def _build_player_index(matchups: DataFrame) -> DataFrame:
    """Return totals per format, side and player, with the format ``mean`` and a surrogate key, ``number``."""
    format_means = matchups.groupBy("format").agg(
        *to_named_columns(mean="sum(runs) / sum(balls)")
    )
    unpivoted = matchups.selectExpr(
        "*", "stack(2, 'batter', batter, 'bowler', bowler) AS (side, player)"
    )
    career_totals = unpivoted.groupBy("format", "side", "player").agg(
        *to_named_columns(**totals("balls", "runs"))
    )
    return look_up(career_totals, format_means, "format").selectExpr(
        "*", "monotonically_increasing_id() AS number"
    )


def _encode_matchups(matchups: DataFrame, player_index: DataFrame) -> DataFrame:
    """Replace player names with surrogate keys and compute ``surplus``, the residual runs over the format mean."""
    batters = player_index.filter("side = 'batter'").selectExpr(
        "format", "player AS batter", "number AS batter_no", "mean"
    )
    bowlers = player_index.filter("side = 'bowler'").selectExpr(
        "format", "player AS bowler", "number AS bowler_no"
    )
    joined = matchups.join(batters, ["format", "batter"]).join(
        bowlers, ["format", "bowler"]
    )
    return joined.selectExpr(
        "batter_no AS batter",
        "bowler_no AS bowler",
        "balls",
        "runs - balls * mean AS surplus",
    )


def _aggregate_matchups(balls: DataFrame, matches: DataFrame) -> DataFrame:
    return (
        balls.dropna(subset=["batter", "bowler", "runs_batter"])
        .groupBy("match_id", "batter", "bowler")
        .agg(*to_named_columns(balls="count(*)", runs="sum(runs_batter)"))
        .join(
            matches.filter("format IS NOT NULL").selectExpr("match_id", "format"),
            "match_id",
        )
        .groupBy("format", "batter", "bowler")
        .agg(*to_named_columns(**totals("balls", "runs")))
    )
