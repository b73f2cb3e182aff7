"""Truth discovery: estimate each source's reliability and the most likely value when sources conflict.

Beliefs and reliabilities are updated alternately, as in expectation maximisation. The updates
depend only on which sources agree, not on the values themselves. Players are therefore grouped by
agreement pattern first, so each iteration processes a few patterns rather than all the claims.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns
from scorebook.operators.joins import look_up
from scorebook.session import materialize

# Beliefs within this tolerance are treated as equal.
BELIEF_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TruthDiscoveryModel:
    """Parameters of the truth discovery model.

    A source is correct with probability equal to its reliability; otherwise it picks one of
    ``wrong_values`` incorrect values at random. The prior for each source is ``prior_right``
    correct claims out of ``prior_claims``.
    """

    wrong_values: int = 10
    prior_right: int = 4
    prior_claims: int = 5
    rounds: int = 10


def estimate_reliability(
    claims: DataFrame, model: TruthDiscoveryModel = TruthDiscoveryModel()
) -> DataFrame:
    """Add the source's ``reliability`` and the value's ``belief`` to ``validation.extract_source_claims`` rows.

    Each attribute is estimated independently. A sole claim is accepted and does not affect its source's
    reliability. ``likeliest`` flags the value with the highest belief, with ties broken by the lowest value.
    """
    # A null source denotes the dimension table. Wrapping it in a struct lets it join and sort like any other source.
    claims = materialize(claims).selectExpr("*", "struct(source) AS voice")
    pattern_claims = materialize(_aggregate_claim_patterns(claims))
    reliabilities = pattern_claims.selectExpr(
        "attribute", "voice", "0D AS estimate"
    ).limit(0)
    reliability_expr = f"({model.prior_right} + sum(players * belief)) / ({model.prior_claims} + sum(players))"
    for _ in range(model.rounds):
        scored_claims = _with_beliefs(pattern_claims, "pattern", reliabilities, model)
        reliabilities = materialize(
            scored_claims.groupBy("attribute", "voice").agg(
                *to_named_columns(estimate=reliability_expr)
            )
        )

    has_highest_belief = f"belief >= highest_belief - {BELIEF_TOLERANCE}D"
    likeliest_expr = f"value = min(if({has_highest_belief}, value, NULL)) OVER (PARTITION BY attribute, player_id) AS likeliest"
    scored_claims = _with_beliefs(claims, "player_id", reliabilities, model)
    return scored_claims.selectExpr(
        "player_id",
        "attribute",
        "source",
        "value",
        "reliability",
        "belief",
        likeliest_expr,
    )


def summarise_sources(estimates: DataFrame) -> DataFrame:
    """Return the reliability, claim count and outvoted claim count for each attribute and source."""
    aggs = to_named_columns(
        reliability="max(reliability)",
        claims="count(*)",
        outvoted="count_if(NOT likeliest)",
    )
    return (
        estimates.groupBy("attribute", "source")
        .agg(*aggs)
        .orderBy("attribute", "source")
    )


def _aggregate_claim_patterns(claims: DataFrame) -> DataFrame:
    """Return one set of claims per agreement ``pattern``, with index-encoded values and a ``players`` count.

    A player has at most one claim per source, which bounds the size of the collected arrays.
    """
    source_groups = claims.groupBy("player_id", "attribute", "value").agg(
        *to_named_columns(camp="sort_array(collect_list(voice))")
    )
    player_patterns = source_groups.groupBy("player_id", "attribute").agg(
        *to_named_columns(camps="sort_array(collect_list(camp))")
    )
    pattern_counts = (
        player_patterns.filter("size(flatten(camps)) > 1")
        .groupBy("attribute", "camps")
        .agg(*to_named_columns(players="count(*)"))
    )
    indexed_groups = pattern_counts.selectExpr(
        "*",
        "sha2(to_json(camps), 256) AS pattern",
        "posexplode(camps) AS (value, camp)",
    )
    return indexed_groups.selectExpr(
        "attribute", "pattern", "players", "value", "explode(camp) AS voice"
    )


def _with_beliefs(
    claims: DataFrame,
    entity_col: str,
    reliabilities: DataFrame,
    model: TruthDiscoveryModel,
) -> DataFrame:
    """Add each claim's ``belief``, using the log-sum-exp trick to avoid overflow when many sources agree."""
    entity_window = f"OVER (PARTITION BY attribute, {entity_col})"
    value_window = (
        f"OVER (PARTITION BY attribute, {entity_col} ORDER BY value RANGE CURRENT ROW)"
    )
    log_odds = f"ln({model.wrong_values} * reliability / (1 - reliability))"
    return (
        look_up(claims, reliabilities, ["attribute", "voice"])
        .selectExpr(
            "*",
            f"coalesce(estimate, {model.prior_right} / {model.prior_claims}) AS reliability",
        )
        .selectExpr(
            "*",
            f"sum({log_odds}) {value_window} AS log_weight",
            f"count(*) {value_window} AS voices",
        )
        .selectExpr("*", f"exp(log_weight - max(log_weight) {entity_window}) AS weight")
        .selectExpr("*", f"1 / sum(weight / voices) {entity_window} AS highest_belief")
        .selectExpr("*", "least(weight * highest_belief, 1) AS belief")
    )
