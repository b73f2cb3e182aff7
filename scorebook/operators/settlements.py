"""Resolve ambiguous player names and relink fact rows to the resolved players.

Facts are linked by match and name, so two players with the same name in one match are either both
unlinked or both linked to the same id. A settlement links by match, team and name instead. It comes
from a manual ruling, or from a ``namesakes.assign_namesakes`` proposal with enough support.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns, total
from scorebook.operators.joins import look_up, union_by_name
from scorebook.operators.links import LINK_KEY
from scorebook.operators.namesakes import SLOT_KEY

MIN_SUPPORT = 2

_MATCH_PLAYER_KEY = ["match_id", "player_id"]


def resolve_slots(
    proposals: DataFrame,
    rulings: DataFrame,
    candidates: DataFrame,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return each slot in ``proposals`` with its ``outcome``, and its ``player_id`` if ``ruled`` or ``accepted``.

    The latest ruling for a slot applies, with ties broken by highest player id. The outcome is ``rejected``
    if the ruling has no player, and ``not_listed`` if the player is not in ``candidates``. Without a ruling,
    a proposal supported by at least ``min_support`` matches is accepted; otherwise the slot stays ``open``.

    A player cannot appear for both teams in a match. A ruling overrides a proposal for the other team,
    while two rulings or two proposals invalidate each other. Each discarded assignment is marked ``conflict``.
    """
    latest_rulings = rulings.groupBy(*SLOT_KEY).agg(
        *to_named_columns(ruling="max(struct(source_order, player_id))")
    )
    proposed_id_expr = f"if(status = 'proposed' AND support >= {min_support:d}, proposed_player_id, NULL)"
    assignments = proposals.join(latest_rulings, SLOT_KEY, "left").selectExpr(
        *SLOT_KEY,
        "fact_name",
        "ruling IS NOT NULL AS is_ruled",
        f"nvl2(ruling, ruling.player_id, {proposed_id_expr}) AS player_id",
    )
    assignments = assignments.join(
        candidates.selectExpr("*", "true AS is_listed"),
        [*LINK_KEY, "player_id"],
        "left",
    )

    def unique_team_expr(condition: str) -> str:
        min_team, max_team = (
            f"{agg_func}(team) FILTER (WHERE {condition})"
            for agg_func in ("min", "max")
        )
        return f"if({min_team} = {max_team}, {min_team}, NULL)"

    played_for_expr = f"if(any(is_ruled), {unique_team_expr('is_ruled')}, {unique_team_expr('NOT is_ruled')})"
    player_teams = (
        assignments.filter("is_listed")
        .groupBy(*_MATCH_PLAYER_KEY)
        .agg(*to_named_columns(played_for=played_for_expr))
    )
    outcome_expr = """CASE WHEN player_id IS NULL THEN if(is_ruled, 'rejected', 'open')
                      WHEN is_listed IS NULL THEN 'not_listed'
                      WHEN team IS DISTINCT FROM played_for THEN 'conflict'
                      ELSE if(is_ruled, 'ruled', 'accepted') END AS outcome"""
    outcomes = look_up(assignments, player_teams, _MATCH_PLAYER_KEY).selectExpr(
        *SLOT_KEY, outcome_expr, "player_id"
    )
    return outcomes.withColumn(
        "player_id", F.expr("if(outcome IN ('ruled', 'accepted'), player_id, NULL)")
    )


def relink_fact(
    fact: DataFrame, settlements: DataFrame, team_col: str, name_col: str
) -> DataFrame:
    """Apply the player ids from :func:`resolve_slots` to ``fact``, joining on match, ``team_col`` and ``name_col``.

    ``named_player_id`` preserves the original name-based id. A row without a settlement also keeps that
    id as its ``player_id``, unless the player was resolved to the other team, in which case it becomes null.
    """
    resolved = settlements.filter("player_id IS NOT NULL")
    ids_by_slot = resolved.selectExpr(
        "match_id",
        f"team AS {team_col}",
        f"name AS {name_col}",
        "player_id AS settled_id",
    )
    teams_by_player = resolved.groupBy(*_MATCH_PLAYER_KEY).agg(
        *to_named_columns(settled_team="min(team)")
    )
    joined = look_up(
        look_up(fact, ids_by_slot, ["match_id", team_col, name_col]),
        teams_by_player,
        _MATCH_PLAYER_KEY,
    )
    player_id_expr = f"coalesce(settled_id, if(settled_team != {team_col}, NULL, player_id)) AS player_id"
    columns = (
        player_id_expr if column == "player_id" else column for column in fact.columns
    )
    return joined.selectExpr(*columns, "player_id AS named_player_id")


def diff_relinked_careers(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Compare matches, runs and wickets before and after :func:`relink_fact` for players who gain or lose rows.

    Only the affected players' rows are aggregated. Totals are zero for a state in which a player has no rows.
    """
    unpivoted = union_by_name([batting, bowling]).selectExpr(
        "match_id",
        "runs",
        "wickets",
        "player_id IS DISTINCT FROM named_player_id AS is_moved",
        "stack(2, 'before', named_player_id, 'after', player_id) AS (state, player_id)",
    )
    affected_ids = (
        unpivoted.filter("is_moved AND player_id IS NOT NULL")
        .select("player_id")
        .distinct()
    )

    def build_state_aggs(state: str) -> dict[str, str]:
        sums = {
            f"{name}_{state}": total(f"if(state = '{state}', {name}, NULL)")
            for name in ("runs", "wickets")
        }
        return {
            f"matches_{state}": f"count(DISTINCT if(state = '{state}', match_id, NULL))",
            **sums,
        }

    state_by_metric = {"lines_lost": "before", "lines_gained": "after"}
    count_aggs = {
        name: f"count_if(is_moved AND state = '{state}')"
        for name, state in state_by_metric.items()
    }
    grouped = look_up(unpivoted, affected_ids, "player_id", "left_semi").groupBy(
        "player_id"
    )
    return grouped.agg(
        *to_named_columns(
            **count_aggs, **build_state_aggs("before"), **build_state_aggs("after")
        )
    )
