"""Infer playing roles from batting position and bowling workload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.rates import ratio_or_zero
from scorebook.functions.scoring import INNINGS, PLAYING_ORDER
from scorebook.functions.sql import to_named_columns, is_in, quote, total
from scorebook.functions.text import (
    ROLE_NULL_MARKERS,
    NOT_AVAILABLE,
    person_key,
    trimmed,
)
from scorebook.operators.enrichment import EnrichmentResult
from scorebook.operators.joins import (
    clear_partitioning,
    look_up,
    union_by_name,
    get_unambiguous_values,
)
from scorebook.operators.ordering import reduce_to_first_candidates

# Valid player roles.
ROLES = (
    "Batter",
    "Opening Batter",
    "Top order Batter",
    "Middle order Batter",
    "Wicketkeeper Batter",
    "Bowler",
    "Allrounder",
    "Batting Allrounder",
    "Bowling Allrounder",
)
CONFIDENCE_LEVELS = ("NONE", "LOW", "MEDIUM", "HIGH")

# The short name is excluded by default because it is the most likely to be ambiguous.
NAME_COLUMNS = ("full_name", "display_name")

# Thresholds for the three bowling workload levels. ``share`` is the fraction of matches bowled in,
# ``bpm`` is balls per match and ``bpi`` is balls per innings bowled.
BOWLING_WORKLOAD_RULES = {
    "meaningful": "bowl_innings >= 2 AND (share >= 0.25 OR bpm >= 6 OR bpi >= 12)",
    "regular": "bowl_innings >= 3 AND bpi >= 9 AND (share >= 0.4 OR bpm >= 9)",
    "heavy": "bowl_innings >= 3 AND share >= 0.6 AND bpi >= 15",
}
# Role rules based on bowling workload and median batting position. The first matching rule applies.
ROLE_RULES = (
    ("bat_innings = 0 AND meaningful", "Bowler"),
    ("bat_innings = 0", NOT_AVAILABLE),
    ("heavy AND median_position >= 7", "Bowler"),
    ("regular AND median_position <= 4.5 AND NOT heavy", "Batting Allrounder"),
    ("regular AND median_position >= 6 AND (heavy OR bpi >= 18)", "Bowling Allrounder"),
    ("regular", "Allrounder"),
    ("median_position <= 3.5", "Top order Batter"),
    ("median_position <= 7", "Middle order Batter"),
    ("true", "Batter"),
)
# Sample size criteria. Each one that is met adds a point to the confidence score.
CONFIDENCE_CRITERIA = (
    "matches >= 8",
    "matches >= 20",
    "greatest(bat_innings, bowl_innings) >= 8",
    "matches >= 5 AND greatest(bat_innings, bowl_innings) >= 3",
)

_ORDER_BITS = dict(zip(PLAYING_ORDER, (16, 12, 35)))


def build_innings_appearances(deliveries: DataFrame) -> DataFrame:
    """Reduce deliveries to a few rows per innings and ``name``, each with ``balls`` bowled or a batting ``arrival``.

    The minimum ``arrival`` for a name is its first appearance at the crease. ``given_id`` is the player
    id from the deliveries' ``batter_id``, ``non_striker_id`` or ``bowler_id`` column, if present.
    """

    def identity_columns(participant: str) -> list[str]:
        return (
            [participant, f"{participant}_id"]
            if f"{participant}_id" in deliveries.columns
            else [participant]
        )

    def given_id_expr(participant: str) -> str:
        return (
            f"{participant}_id"
            if f"{participant}_id" in deliveries.columns
            else "bigint(NULL)"
        )

    partnerships = reduce_to_first_candidates(
        deliveries,
        [*INNINGS, *identity_columns("batter"), *identity_columns("non_striker")],
        _ORDER_BITS,
    )
    stack_args = f"0, batter, {given_id_expr('batter')}, 1, non_striker, {given_id_expr('non_striker')}"
    arrival_expr = "struct(over_no IS NULL AS no_over, over_no, ball IS NULL AS no_ball, ball, delivery_seq, crease)"
    batting = partnerships.selectExpr(
        "*", f"stack(2, {stack_args}) AS (crease, name, given_id)"
    ).selectExpr(*INNINGS, "name", "given_id", f"{arrival_expr} AS arrival")
    bowler_counts = deliveries.groupBy(*INNINGS, *identity_columns("bowler")).count()
    bowling = bowler_counts.selectExpr(
        *INNINGS,
        "bowler AS name",
        f"{given_id_expr('bowler')} AS given_id",
        "count AS balls",
    )
    return union_by_name([batting, bowling])


def build_lineups(appearances: DataFrame, player_col: str) -> DataFrame:
    """Aggregate :func:`build_innings_appearances` to balls bowled and batting ``position`` per innings and player.

    ``position`` is null for players who did not bat. ``stands_for_match`` flags one innings per player
    and match, the one in which they bowled most. The window functions process one row per innings
    and ``player_col``, regardless of the number of deliveries.
    """
    aggregated = appearances.groupBy(*INNINGS, player_col).agg(
        *to_named_columns(arrival="min(arrival)", balls=total("balls"))
    )
    position_expr = f"row_number() OVER (PARTITION BY {', '.join(INNINGS)} ORDER BY arrival NULLS LAST, {player_col})"
    workload_rank_expr = (
        f"row_number() OVER (PARTITION BY match_id, {player_col} ORDER BY balls DESC)"
    )
    return aggregated.repartition("match_id").selectExpr(
        *INNINGS,
        player_col,
        "balls",
        f"nvl2(arrival, {position_expr}, NULL) AS position",
        f"{workload_rank_expr} = 1 AS stands_for_match",
    )


def _resolve_player_appearances(
    deliveries: DataFrame, players: DataFrame, name_columns: Sequence[str]
) -> DataFrame:
    """Return the appearances that match a known player by ``given_id``, or by an unambiguous name if it is null."""
    name_keys_expr = (
        f"explode(array({', '.join(map(person_key, name_columns))})) AS name_key"
    )
    name_lookup = get_unambiguous_values(
        players.selectExpr("player_id", name_keys_expr).filter("name_key != ''"),
        ["name_key"],
        "player_id",
    )
    appearances = build_innings_appearances(deliveries).selectExpr(
        "*", f"{person_key('name')} AS name_key"
    )
    if {"batter_id", "non_striker_id", "bowler_id"}.isdisjoint(deliveries.columns):
        return look_up(appearances, name_lookup, "name_key", "inner")
    resolved = look_up(appearances, name_lookup, "name_key").withColumn(
        "player_id", F.coalesce("given_id", "player_id")
    )
    # Spark would not split a skewed player's partition if the downstream aggregation could reuse this shuffle.
    return clear_partitioning(resolved.join(players, "player_id", "left_semi"))


def compute_batting_positions(
    deliveries: DataFrame,
    players: DataFrame,
    name_columns: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """Rank known players by order of arrival at the crease. Unmatched names are excluded before ranking."""
    arrivals = _resolve_player_appearances(deliveries, players, name_columns).filter(
        "arrival IS NOT NULL"
    )
    return build_lineups(arrivals, "player_id").drop("balls", "stands_for_match")


def role_features(
    deliveries: DataFrame,
    players: DataFrame,
    name_columns: Sequence[str] = NAME_COLUMNS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Compute batting position and bowling workload features for all players, or for those in ``only``.

    Counts and shares are 0 for players with no appearances.
    """
    innings = build_lineups(
        _resolve_player_appearances(deliveries, players, name_columns), "player_id"
    )
    target_ids = (players if only is None else only).selectExpr("player_id")
    if only is not None:
        innings = clear_partitioning(innings.join(target_ids, "player_id", "left_semi"))
    features = target_ids.join(compute_career_features(innings), "player_id", "left")
    return features.fillna(
        0, [name for name in features.columns if not name.endswith("_position")]
    )


def compute_career_features(innings: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_lineups` by ``player_id``."""
    aggs = {
        "matches": "count_if(stands_for_match)",
        "bat_innings": "count(position)",
        "mean_position": "avg(position)",
        # The exact median keeps one counter per distinct position, not one entry per innings.
        "median_position": "median(position)",
        "top_three_share": ratio_or_zero("count_if(position <= 3)", "count(position)"),
        "top_four_share": ratio_or_zero("count_if(position <= 4)", "count(position)"),
        "middle_share": ratio_or_zero(
            "count_if(position BETWEEN 4 AND 7)", "count(position)"
        ),
        "balls": "sum(balls)",
        "bowl_innings": "count_if(balls > 0)",
        "bowl_matches": "count_if(stands_for_match AND balls > 0)",
    }
    careers = innings.groupBy("player_id").agg(*to_named_columns(**aggs))
    return careers.selectExpr(
        "*",
        f"{ratio_or_zero('bowl_matches', 'matches')} AS share",
        f"{ratio_or_zero('balls', 'matches')} AS bpm",
        f"{ratio_or_zero('balls', 'bowl_innings')} AS bpi",
    )


def classify(features: DataFrame) -> DataFrame:
    """Add ``inferred_role``, ``confidence`` and a readable ``evidence`` summary to the output of :func:`role_features`."""
    role_cases = " ".join(
        f"WHEN {condition} THEN {quote(role)}" for condition, role in ROLE_RULES
    )
    points_expr = " + ".join(f"int({condition})" for condition in CONFIDENCE_CRITERIA)
    confidence_expr = f"""CASE WHEN inferred_role = {quote(NOT_AVAILABLE)} THEN 'NONE'
                          WHEN points >= 3 THEN 'HIGH' WHEN points = 2 THEN 'MEDIUM' ELSE 'LOW' END"""
    evidence_expr = """if(matches = 0, 'no match evidence', format_string(
        '%d matches; batted in %d innings, median position %s; bowled in %d innings and %.0f%% of matches, '
        '%.1f balls a match, %.1f an innings',
        matches, bat_innings, coalesce(string(median_position), 'none'), bowl_innings, 100 * share, bpm, bpi))"""
    return (
        features.select(
            "*", *to_named_columns(**BOWLING_WORKLOAD_RULES, points=points_expr)
        )
        .selectExpr("*", f"CASE {role_cases} END AS inferred_role")
        .selectExpr(
            *features.columns,
            "inferred_role",
            f"{confidence_expr} AS confidence",
            f"{evidence_expr} AS evidence",
        )
    )


def propose_roles(
    deliveries: DataFrame,
    players: DataFrame,
    name_columns: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """Return the features and inferred role for each player whose role is missing."""
    descriptive_columns = [
        name
        for name in ("full_name", "display_name", "country", "key_profile")
        if name in players.columns
    ]
    players_without_role = players.filter(ROLE_NULL_MARKERS.matches("role")).selectExpr(
        "player_id", *descriptive_columns
    )
    return players_without_role.join(
        classify(
            role_features(deliveries, players, name_columns, only=players_without_role)
        ),
        "player_id",
    )


def role_family_expr(role_col: str) -> str:
    """Return a SQL expression that maps a role to its family: ``Batter``, ``Bowler``, ``Allrounder`` or null."""
    trimmed_role = trimmed(role_col)
    return f"""CASE WHEN {trimmed_role} = 'Bowler' THEN 'Bowler' WHEN endswith({trimmed_role}, 'Allrounder') THEN 'Allrounder'
                    WHEN endswith({trimmed_role}, 'Batter') THEN 'Batter' END"""


def evaluate_role_rules(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Measure rule accuracy against players with a known role, by inferred role and confidence.

    Use this to choose a minimum confidence. ``agreement`` is the fraction assigned to the correct role family.
    """
    known_roles = players.selectExpr("player_id", f"{trimmed('role')} AS role").filter(
        is_in("role", ROLES)
    )
    aggs = {
        "players": "count(*)",
        "same_role": "count_if(role = inferred_role)",
        "same_family": f"count_if({role_family_expr('role')} = {role_family_expr('inferred_role')})",
    }
    return (
        classify(role_features(deliveries, players))
        .join(known_roles, "player_id")
        .groupBy("inferred_role", "confidence")
        .agg(*to_named_columns(**aggs))
        .selectExpr("*", "same_family / players AS agreement")
    )


def apply_roles(
    players: DataFrame, proposals: DataFrame, min_confidence: str = "LOW"
) -> EnrichmentResult:
    """Fill in the proposed roles that have at least ``min_confidence``."""
    accepted_levels = CONFIDENCE_LEVELS[CONFIDENCE_LEVELS.index(min_confidence) :]
    is_accepted = f"{is_in('confidence', accepted_levels)} AND inferred_role != {quote(NOT_AVAILABLE)}"
    updated = (
        players.join(
            proposals.selectExpr("player_id", "inferred_role", "confidence"),
            "player_id",
            "left",
        )
        .selectExpr(
            "*", "role AS old_role", f"coalesce({is_accepted}, false) AS applied"
        )
        .withColumn("role", F.expr("if(applied, inferred_role, role)"))
    )
    return EnrichmentResult(
        players=updated.select(players.columns),
        audit=updated.selectExpr(
            "player_id", "old_role", "role", "confidence", "applied"
        ),
        may_change={
            "role": f"{ROLE_NULL_MARKERS.matches('old_value')} AND NOT {ROLE_NULL_MARKERS.matches('new_value')}"
        },
    )
