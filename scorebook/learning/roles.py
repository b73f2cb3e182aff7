"""Classify players as batters, bowlers or allrounders with a model trained on players with known roles."""

from pyspark.sql import DataFrame

from scorebook.functions.rates import ratio_or_zero
from scorebook.functions.sql import to_named_columns
from scorebook.learning import logistic
from scorebook.operators import roles
from scorebook.operators.links import with_player_id
from scorebook.session import materialize

LABELS = ("Allrounder", "Batter", "Bowler")
# Every fifth player id is held out for testing.
TEST_SPLIT_MODULUS = 5

# Impute a lower-order batting position for players who have never batted.
_POSITION = "least(coalesce(mean_position, 9), 11) / 11"
FEATURES = {
    "position": _POSITION,
    "position_squared": f"pow({_POSITION}, 2)",
    "in_the_tail": f"greatest({_POSITION} - 7 / 11, 0)",
    "top_order": "top_four_share",
    "middle_order": "middle_share",
    "batting_rate": f"least({ratio_or_zero('bat_innings', 'matches')}, 1)",
    "has_bowled": "int(balls > 0)",
    "bowling_rate": "share",
    "bowling_rate_squared": "share * share",
    "spell_length": "log1p(bpi)",
    "bowls_and_bats_low": f"share * {_POSITION}",
}


def predict_roles(
    deliveries: DataFrame, players: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the ``label`` (if known), ``predicted`` role and its probability for each player with an appearance."""
    appearances = with_player_id(
        roles.build_innings_appearances(deliveries), links, "name", keep_unlinked=True
    )
    # Keep unlinked names until the batting order is computed; dropping them would shift later batters up.
    person_expr = "struct(player_id, nvl2(player_id, NULL, name) AS name) AS person"
    keyed_appearances = appearances.filter("name IS NOT NULL").selectExpr(
        "*", person_expr
    )
    lineups = roles.build_lineups(keyed_appearances, "person").selectExpr(
        "*", "person.player_id"
    )
    split_expr = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN player_id % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    features_df = materialize(
        roles.compute_career_features(lineups)
        .join(
            players.selectExpr(
                "player_id", f"{roles.role_family_expr('role')} AS label"
            ),
            "player_id",
        )
        .select(
            "player_id",
            "matches",
            "label",
            *to_named_columns(split=split_expr, **FEATURES),
        )
    )
    model = logistic.fit(features_df.filter("split = 'train'"), list(FEATURES), LABELS)
    return features_df.selectExpr("*", f"{model.best()} AS best").selectExpr(
        "player_id",
        "matches",
        "label",
        "split",
        "best.label AS predicted",
        "best.probability",
    )


def evaluate_holdout_accuracy(
    predictions: DataFrame, min_matches: int = 3
) -> DataFrame:
    """Return one row with test accuracy and the majority-class baseline, for players with at least ``min_matches``."""
    test_df = predictions.filter(f"split = 'test' AND matches >= {min_matches:d}")
    label_counts = test_df.groupBy("label").agg(
        *to_named_columns(players="count(*)", right="count_if(predicted = label)")
    )
    return label_counts.selectExpr(
        "coalesce(sum(players), 0) AS test_players",
        "sum(right) / sum(players) AS accuracy",
        "max(players) / sum(players) AS commonest_share",
    )
