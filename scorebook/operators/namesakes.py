"""Disambiguate players who share a name within a match, using each player's team history.

A slot is a name that batted or bowled for one team in one match. Slots with the same normalised
name share the same candidates, and a player can fill at most one of them. This is solved as a
maximum-weight bipartite assignment, and a player is proposed only if all optimal assignments agree.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns
from scorebook.functions.text import without_namesake_suffix
from scorebook.operators.joins import look_up
from scorebook.operators.links import LINK_KEY
from scorebook.session import materialize

# Pickle this module by value so executors can run the solver without importing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOT_KEY = ["match_id", "team", "name"]


def assign_namesakes(slots: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign a ``status`` to each ``facts.build_team_sheets`` slot with multiple ``links.get_crosswalk_candidates`` rows.

    A player's ``support`` for a team is the number of matches in which they were the only candidate
    for one of its slots. A slot is ``proposed`` if every assignment that maximises total support gives
    it the same player, ``unassigned`` if none gives it a player, and ``tied`` otherwise.
    """
    candidate_counts = candidates.groupBy(*LINK_KEY).agg(
        *to_named_columns(candidates="count(*)", first_candidate="min(player_id)")
    )
    normalised_slots = slots.selectExpr(
        *SLOT_KEY, f"{without_namesake_suffix('name')} AS fact_name"
    )
    slots_with_counts = materialize(
        look_up(normalised_slots, candidate_counts, LINK_KEY, "inner")
    )
    unambiguous = slots_with_counts.filter("candidates = 1")
    ambiguous = slots_with_counts.filter("candidates > 1")
    by_team_player = unambiguous.groupBy(
        "team", *to_named_columns(player_id="first_candidate")
    )
    support = by_team_player.agg(*to_named_columns(support="count(DISTINCT match_id)"))

    options = look_up(
        ambiguous.join(candidates, list(LINK_KEY)),
        support,
        ["team", "player_id"],
        "inner",
    )
    slot_counts = ambiguous.groupBy(*LINK_KEY).agg(*to_named_columns(slots="count(*)"))
    # Keep the top slots + 1 candidates per slot: the other slots cannot take enough of them for a further candidate or tie to matter.
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(SLOT_KEY)} ORDER BY support DESC, player_id) AS place"
    top_options = (
        look_up(options, slot_counts, LINK_KEY, "inner")
        .selectExpr("*", rank_expr)
        .filter("place <= slots + 1")
    )
    assignments = (
        top_options.select(*SLOT_KEY, "player_id", "support", "fact_name")
        .groupBy(*LINK_KEY)
        .applyInArrow(
            _resolve_slot_options,
            "match_id long, team string, name string, player_id long, support long, agreed boolean",
        )
    )
    return ambiguous.join(assignments, SLOT_KEY, "left").selectExpr(
        *SLOT_KEY,
        "fact_name",
        "candidates",
        "CASE WHEN agreed THEN 'proposed' WHEN NOT agreed THEN 'tied' ELSE 'unassigned' END AS status",
        "if(agreed, player_id, NULL) AS proposed_player_id",
        "if(agreed, support, NULL) AS support",
    )


def solve_assignment(weights: np.ndarray) -> np.ndarray:
    """Return each row's column in a maximum-weight assignment of a square matrix, using the Hungarian algorithm.

    Each row is added along the cheapest augmenting path. Column potentials keep the reduced costs
    non-negative, so the path can be found with a Dijkstra-style shortest-path search.
    """
    potentials = np.zeros(len(weights), np.int64)
    row_by_column = np.full(len(weights), -1)
    for row, row_weights in enumerate(weights):
        costs = potentials - row_weights
        predecessors = np.full(len(row_weights), -1)
        visited = np.zeros(len(row_weights), bool)
        while (
            row_by_column[column := np.flatnonzero(~visited)[costs[~visited].argmin()]]
            >= 0
        ):
            visited[column] = True
            net_costs = potentials - weights[row_by_column[column]]
            new_costs = costs[column] + net_costs - net_costs[column]
            improved = ~visited & (new_costs < costs)
            costs[improved], predecessors[improved] = new_costs[improved], column
        potentials[visited] += costs[column] - costs[visited]
        while predecessors[column] >= 0:
            row_by_column[column] = row_by_column[predecessors[column]]
            column = predecessors[column]
        row_by_column[column] = row
    return np.argsort(row_by_column)


def compute_optimal_assignment_mask(weights: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the cells used by at least one maximum-weight assignment.

    A row can take another row's column if that move lies on a zero-cost cycle, found with Floyd-Warshall.
    """
    assigned_columns = solve_assignment(weights)
    permuted_weights = weights[:, assigned_columns]
    edge_costs = path_costs = permuted_weights.diagonal()[:, None] - permuted_weights
    for via in range(len(weights)):
        path_costs = np.minimum(path_costs, path_costs[:, [via]] + path_costs[[via]])
    return (edge_costs + path_costs.T == 0)[:, np.argsort(assigned_columns)]


def _resolve_slot_options(options: pa.Table) -> pa.Table:
    """Return one option per slot filled by any optimal assignment, with ``agreed`` true if they all choose it."""
    index_by_slot: dict[tuple, int] = {}
    slot_keys = zip(options["team"].to_pylist(), options["name"].to_pylist())
    slot_indices = np.array(
        [index_by_slot.setdefault(slot, len(index_by_slot)) for slot in slot_keys]
    )
    player_indices = np.unique(options["player_id"].to_numpy(), return_inverse=True)[1]
    # A zero-weight cell represents leaving the slot unassigned.
    weights = np.zeros(
        (max(slot_indices.max(), player_indices.max()) + 1,) * 2, np.int64
    )
    weights[slot_indices, player_indices] = options["support"].to_numpy()
    optimal_mask = compute_optimal_assignment_mask(weights)
    optimal_indices = np.flatnonzero(optimal_mask[slot_indices, player_indices])
    filled_slots, first_indices = np.unique(
        slot_indices[optimal_indices], return_index=True
    )
    agreed = pa.array(optimal_mask[filled_slots].sum(axis=1) == 1)
    return (
        options.drop_columns("fact_name")
        .take(optimal_indices[first_indices])
        .append_column("agreed", agreed)
    )
