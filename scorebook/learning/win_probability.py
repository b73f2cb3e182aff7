"""Ball-by-ball win probability model for the chasing team in limited-overs matches."""

from pyspark.sql import DataFrame

from scorebook.functions import scoring
from scorebook.functions.scoring import PLAYING_ORDER
from scorebook.functions.sql import to_named_columns, quote, totals
from scorebook.learning import logistic
from scorebook.operators import results
from scorebook.operators.joins import plan_match_filters
from scorebook.operators.links import with_player_id
from scorebook.operators.ordering import Series, with_running_columns
from scorebook.operators.validation import deduplicate_deliveries
from scorebook.session import materialize

BALLS_PER_INNINGS = {"T20": 120, "ODI": 300, "ODM": 300}
# Every fifth match id is held out for testing.
TEST_SPLIT_MODULUS = 5
# Probabilities are summed as fixed-point integers so that the result does not depend on row order.
_FIXED_POINT_SCALE = 10**9

_RUNS_NEEDED = "greatest(runs_needed, 0)"
_BALLS_REMAINING = "(greatest(balls_left, 0) + 1)"
_WICKETS_REMAINING = (
    f"(greatest({results.WICKETS_PER_INNINGS} - wickets_lost, 0) + 0.5D)"
)
# Expected future runs scale with the balls and wickets remaining; their standard deviation with the square root.
_MATCH_STATE_FEATURES = {
    "runs": f"log1p({_RUNS_NEEDED})",
    "balls": f"sqrt({_BALLS_REMAINING})",
    "wickets": f"sqrt({_WICKETS_REMAINING})",
    "required_rate": f"ln(({_RUNS_NEEDED} + 1) / {_BALLS_REMAINING})",
    "behind_the_rate": f"least(({_RUNS_NEEDED} - {_BALLS_REMAINING}) / sqrt({_BALLS_REMAINING}), 15)",
    "behind_on_wickets": f"least(({_RUNS_NEEDED} - 20 * {_WICKETS_REMAINING}) / sqrt({_WICKETS_REMAINING}), 100)",
    "reached": "int(runs_needed <= 0)",
}
# Scoring rates are higher in T20, so each feature also gets a T20 interaction term.
FEATURES = {
    "short": "int(format = 'T20')",
    **_MATCH_STATE_FEATURES,
    **{
        f"short_{name}": f"int(format = 'T20') * {feature}"
        for name, feature in _MATCH_STATE_FEATURES.items()
    },
}


def build_chase_states(
    deliveries: DataFrame, matches: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the match state after each second-innings delivery, with the outcome of the chase if known."""
    when_clauses = " ".join(
        f"WHEN {quote(match_format)} THEN {count}"
        for match_format, count in BALLS_PER_INNINGS.items()
    )
    limited_overs = matches.selectExpr(
        "*", f"CASE format {when_clauses} END AS balls_allowed"
    ).filter("balls_allowed IS NOT NULL")
    deliveries = plan_match_filters(limited_overs)[0](deliveries)
    deduplicated = deduplicate_deliveries(deliveries)
    scores = materialize(results.compute_scores_from_deduplicated(deduplicated))
    outcomes = results.match_results(limited_overs, scores, reports).selectExpr(
        "match_id",
        "CASE margin_type WHEN 'wickets' THEN true WHEN 'runs' THEN false END AS chase_won",
    )
    targets = (
        limited_overs.join(outcomes, "match_id")
        .join(scores.filter("innings_no = 1"), "match_id", "left")
        .selectExpr(
            "match_id",
            "format",
            "balls_allowed",
            "coalesce(runs, 0) + 1 AS target",
            "chase_won",
        )
    )
    increment_exprs = {
        "scored": scoring.RESULT_RUNS,
        "bowled": f"int({scoring.IS_LEGAL})",
        "wickets_lost": "int(wicket <=> 1)",
    }
    increment_cols = to_named_columns(
        **{f"{name}_step": expr for name, expr in increment_exprs.items()}
    )
    second_innings = deduplicated.filter("innings_no = 2").select(
        "match_id", *PLAYING_ORDER, *increment_cols
    )
    series_spec = Series(
        ["match_id"],
        PLAYING_ORDER,
        totals={name: f"{name}_step" for name in increment_exprs},
    )
    # Join the targets after computing running totals, so deliveries are sorted only once and with few columns.
    running_totals = with_running_columns(
        second_innings,
        ["match_id"],
        series_spec,
        sized_by=deliveries.filter("innings_no = 2"),
    ).join(targets, "match_id")
    split_expr = f"nvl2(chase_won, if(match_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train'), 'unlabelled')"
    return running_totals.selectExpr(
        "delivery_seq",
        "match_id",
        "target - scored AS runs_needed",
        "balls_allowed - bowled AS balls_left",
        "wickets_lost",
        "chase_won",
        f"{split_expr} AS split",
        "format",
    )


def predict_wins(
    deliveries: DataFrame, matches: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return :func:`build_chase_states` rows with a win ``probability`` based only on the format and current score."""
    chase_states = materialize(build_chase_states(deliveries, matches, reports))
    features_df = chase_states.select(
        "*", *to_named_columns(label="if(chase_won, 'won', 'lost')", **FEATURES)
    )
    model = logistic.fit(
        features_df.filter("split = 'train'"), list(FEATURES), ("lost", "won")
    )
    return features_df.selectExpr(
        *chase_states.drop("format").columns,
        f"{model.probability('won')} AS probability",
    )


def wins_added(
    predictions: DataFrame, deliveries: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute win probability added (WPA) during chases for each ``player_id`` and ``discipline``.

    Each delivery's change in win probability is credited to the batter and debited from the bowler. The first
    delivery of a chase has no previous probability and contributes 0. Names not matched in ``links`` are dropped.
    """
    probabilities = predictions.selectExpr(
        "delivery_seq", f"bigint(rint(probability * {_FIXED_POINT_SCALE})) AS chance"
    )
    second_innings = deliveries.filter("innings_no = 2")
    chase_deliveries = second_innings.select(
        "match_id", *PLAYING_ORDER, "batter", "bowler"
    ).join(probabilities, "delivery_seq")
    rolling_spec = Series(
        ["match_id"],
        PLAYING_ORDER,
        position="place",
        totals={"with_previous": "chance"},
        span=2,
    )
    deltas = with_running_columns(
        chase_deliveries, ["match_id"], rolling_spec, sized_by=second_innings
    ).selectExpr("*", "if(place = 1, 0, 2 * chance - with_previous) AS swing")
    unpivot_expr = "stack(2, 'batting', batter, swing, 'bowling', bowler, -swing) AS (discipline, name, added)"
    by_name = deltas.selectExpr("match_id", unpivot_expr).groupBy(
        "match_id", "discipline", "name"
    )
    match_totals = with_player_id(
        by_name.agg(*to_named_columns(balls="count(*)", **totals("added"))),
        links,
        "name",
    )
    career_aggs = to_named_columns(
        chases="count(DISTINCT match_id)",
        **totals("balls"),
        wins_added=f"sum(added) / {_FIXED_POINT_SCALE}",
    )
    return match_totals.groupBy("player_id", "discipline").agg(*career_aggs)


def evaluate_holdout_mse(predictions: DataFrame) -> DataFrame:
    """Return one row with the test MSE of the model and of a baseline that always predicts the training mean."""

    def avg_on_test_split(expression: str) -> str:
        return f"avg({expression}) FILTER (WHERE split = 'test')"

    train_win_rate = "avg(int(chase_won)) FILTER (WHERE split = 'train')"
    test_win_rate = avg_on_test_split("int(chase_won)")
    return predictions.selectExpr(
        "count_if(split = 'test') AS test_balls",
        f"{avg_on_test_split('pow(probability - int(chase_won), 2)')} AS squared_error",
        f"{test_win_rate} * (1 - 2 * {train_win_rate}) + pow({train_win_rate}, 2) AS constant_squared_error",
    )
