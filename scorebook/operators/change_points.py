"""Change point detection for player careers, using penalised least-squares segmentation.

The optimal segmentation is found by dynamic programming with functional pruning: a candidate phase
end is kept only while it is optimal for some mean (Maidstone, Hocking, Rigaill and Fearnhead, 2017).
This leaves about sqrt(n) candidates for a career of n matches, even if it has no change points.
"""

import math
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns
from scorebook.operators.facts import PLAYER_MATCH_KEY, with_match_columns
from scorebook.operators.tiles import repartition_by_key

# Pickle this module by value so the segmentation code is shipped to executors with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PHASE_MATCHES = 5
# Costs within this relative tolerance of the minimum are treated as ties.
COST_TOLERANCE = 1e-9

_PHASES_SCHEMA = "array<struct<first_match_id: long, last_match_id: long, matches: long, mean: double>>"


def detect_career_phases(
    player_innings: DataFrame, matches: DataFrame, min_matches: int = MIN_PHASE_MATCHES
) -> DataFrame:
    """Split each player's runs per match, and separately their wickets per match, into phases of steady form.

    ``player_innings`` is the output of ``facts.build_player_innings``. Matches are ordered by date,
    nulls last. Every change point depends on the whole career, so each career is collected in a
    single task, as three numbers per match.
    """

    def segment_careers(match_ids: pa.Array, careers: pa.Array) -> pa.Array:
        ids = match_ids.flatten().to_numpy()
        values = careers.flatten().to_numpy()
        offsets = np.append(0, np.cumsum(careers.value_lengths().to_numpy()))
        starts = np.concatenate(
            [
                start + find_phase_starts(values[start:stop], min_matches)
                for start, stop in pairwise(offsets)
            ]
        )
        lengths = np.diff(starts, append=len(values))
        columns = (
            ids[starts],
            ids[starts + lengths - 1],
            lengths,
            np.add.reduceat(values, starts) / lengths,
        )
        phases = pa.StructArray.from_arrays(
            columns, ["first_match_id", "last_match_id", "matches", "mean"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), phases)

    career_key = ["player_id", "side"]
    per_match = player_innings.groupBy(
        *PLAYER_MATCH_KEY, *to_named_columns(side="if(batted, 'batting', 'bowling')")
    )
    dated_df = with_match_columns(
        per_match.agg(*to_named_columns(value="sum(if(batted, runs, wickets))")),
        matches,
        ["match_date"],
    )
    sorted_series_expr = f"sort_array(collect_list(struct(coalesce(unix_date(match_date), {2**31 - 1}), match_id, value)))"
    series_df = (
        repartition_by_key(dated_df, career_key)
        .groupBy(*career_key)
        .agg(*to_named_columns(series=sorted_series_expr))
    )
    phases = F.posexplode(
        F.arrow_udf(segment_careers, _PHASES_SCHEMA)("series.match_id", "series.value")
    ).alias("place", "phase")
    return series_df.select(*career_key, phases).selectExpr(
        *career_key, "place + 1 AS phase_no", "phase.*"
    )


def find_phase_starts(values: np.ndarray, min_length: int) -> np.ndarray:
    """Return the phase start indices that minimise squared error plus ``2 ln(n)`` variances per change point.

    Ties are broken by fewest phases, then by earliest change points.
    """
    if len(values) < 2 * min_length or values.min() == values.max():
        return np.zeros(1, np.int64)
    min_cost, candidates = _find_near_optimal_phases(values - values.mean(), min_length)

    # Minimum cost above the optimum, by start index and number of remaining phases.
    excess = {len(values): {0: 0.0}}
    for start, ends in candidates.items():
        excess[start] = {}
        for end, phase_excess in ends:
            for num_phases, suffix_excess in excess[end].items():
                excess[start][num_phases + 1] = min(
                    phase_excess + suffix_excess,
                    excess[start].get(num_phases + 1, math.inf),
                )

    slack, starts = COST_TOLERANCE * min_cost, [0]
    for remaining in range(
        min(
            num_phases
            for num_phases, total_excess in excess[0].items()
            if total_excess <= slack
        )
        - 1,
        0,
        -1,
    ):
        options = (
            (end, phase_excess, excess[end].get(remaining, math.inf))
            for end, phase_excess in candidates[starts[-1]]
        )
        end, phase_excess, suffix_excess = min(
            option for option in options if option[1] + option[2] <= slack
        )
        slack = max(slack - phase_excess, suffix_excess)
        starts.append(end)
    return np.array(starts)


def _find_near_optimal_phases(
    centred_values: np.ndarray, min_length: int
) -> tuple[float, dict[int, list[tuple[int, float]]]]:
    """Return the minimum cost and, for each start in descending order, its near-optimal ends and their excess cost.

    Costs are relative to the total sum of squares, which each phase reduces by ``sum ** 2 / length``.
    """
    size = len(centred_values)
    prefix_sums = np.append(0, np.cumsum(centred_values))
    sum_of_squares = centred_values @ centred_values
    penalty = 2 * math.log(size) * sum_of_squares / size
    tolerance = COST_TOLERANCE * sum_of_squares
    min_costs = np.full(size + 1, -penalty)
    candidates = {}
    ends = np.array([size])
    low = np.array([-np.inf])
    high = np.array([np.inf])
    for start in range(size - min_length, -1, -1):
        if (new_end := start + min_length) in candidates:
            span = ends - new_end
            mean = (prefix_sums[ends] - prefix_sums[new_end]) / span
            radius_squared = (
                min_costs[new_end] - min_costs[ends] + tolerance
            ) / span + mean**2
            radius = np.sqrt(np.abs(radius_squared))
            low = np.maximum(low, mean - radius)
            high = np.minimum(high, mean + radius)
            is_feasible = (radius_squared >= 0) & (low <= high)
            ends = np.append(ends[is_feasible], new_end)
            low = np.append(low[is_feasible], -np.inf)
            high = np.append(high[is_feasible], np.inf)
        costs = (
            min_costs[ends]
            + penalty
            - (prefix_sums[ends] - prefix_sums[start]) ** 2 / (ends - start)
        )
        min_costs[start] = costs.min()
        is_near_optimal = costs <= min_costs[start] + tolerance
        candidates[start] = list(
            zip(
                ends[is_near_optimal].tolist(),
                (costs[is_near_optimal] - min_costs[start]).tolist(),
            )
        )
    return sum_of_squares + min_costs[0], candidates
