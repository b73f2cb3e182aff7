"""Confidence intervals for career averages and rates, using a Poisson bootstrap over matches.

Instead of sampling a career's matches with replacement, each resample gives every match a random
Poisson weight with mean 1 (Hanley and MacGibbon, 2006). The weight is derived from a hash of the
match and the resample. Resample sums therefore need a single pass, are additive across any split of
a career, and are the same integers regardless of row order or partitioning.
"""

import math
import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.rates import BALLS_PER_OVER, ratio
from scorebook.functions.sql import to_named_columns, totals
from scorebook.operators.facts import PLAYER_MATCH_KEY
from scorebook.operators.joins import look_up
from scorebook.operators.ordering import MAX_GROUP_ROWS
from scorebook.operators.tiles import repartition_by_key
from scorebook.session import materialize

# Pickle this module by value so that the resampling code is shipped to executors with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each measure is a ratio with runs as the numerator: (is a batting measure, denominator column, scale factor).
MEASURES = {
    "batting_average": (True, "outs", 1),
    "strike_rate": (True, "balls", 100),
    "bowling_average": (False, "outs", 1),
    "economy": (False, "balls", BALLS_PER_OVER),
}
_CAREER_KEY = ["player_id", "batted"]
_STAT_COLUMNS = ("runs", "outs", "balls")
# Matches per batch of generated weights, small enough for the weights to stay in the CPU cache.
_MATCH_BATCH_SIZE = 128


@dataclass(frozen=True)
class BootstrapConfig:
    """An interval covers ``level`` of the ``resamples`` and requires ``min_matches`` with a non-zero denominator.

    Careers with more than ``lot_matches`` matches are split into buckets across tasks, which does not change the result.
    """

    level: float = 0.95
    resamples: int = 1000
    min_matches: int = 10
    seed: int = 0
    lot_matches: int = MAX_GROUP_ROWS


def compute_confidence_intervals(
    player_innings: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``estimate``, ``low`` and ``high`` for each player and each of the :data:`MEASURES` defined for them.

    ``player_innings`` is the output of ``facts.build_player_innings``. The bounds are null where there
    are too few matches, and resamples with a zero denominator are excluded.
    """
    stat_aggs = {
        "runs": "sum(if(batted, runs, runs_conceded))",
        "outs": "sum(if(batted, bigint(dismissed), wickets))",
        "balls": "sum(if(batted, balls_faced, legal_balls))",
    }
    match_stats = materialize(
        player_innings.groupBy(*PLAYER_MATCH_KEY, "batted").agg(
            *to_named_columns(**stat_aggs)
        )
    )
    sample_size_aggs = {
        f"matches_with_{name}": f"count_if({name} != 0)" for name in ("outs", "balls")
    }
    careers = materialize(
        match_stats.groupBy(*_CAREER_KEY).agg(
            *to_named_columns(
                matches="count(*)", **totals(*stat_aggs), **sample_size_aggs
            )
        )
    )
    eligible_careers = careers.filter(
        f"greatest({', '.join(sample_size_aggs)}) >= {config.min_matches:d}"
    )
    bucket_counts = eligible_careers.selectExpr(
        *_CAREER_KEY, f"ceil(matches / {config.lot_matches:d}) AS lots"
    )
    with_bounds = careers.join(
        _compute_bootstrap_bounds(
            look_up(match_stats, bucket_counts, _CAREER_KEY, "inner"), config
        ),
        _CAREER_KEY,
        "left",
    )

    def build_stack_row(index: int, name: str) -> str:
        batted, denominator, scale = MEASURES[name]
        has_bounds = f"matches_with_{denominator} >= {config.min_matches:d}"
        low, high = (
            f"if({has_bounds}, bounds[{2 * index + offset}], NULL)" for offset in (0, 1)
        )
        return f"'{name}', if(batted = {batted}, {ratio('runs', denominator, scale)}, NULL), {low}, {high}"

    stack_expr = f"stack({len(MEASURES)}, {', '.join(map(build_stack_row, range(len(MEASURES)), MEASURES))})"
    unpivoted = with_bounds.selectExpr(
        "player_id", "matches", f"{stack_expr} AS (measure, estimate, low, high)"
    )
    return unpivoted.filter("estimate IS NOT NULL").select(
        "player_id", "measure", "matches", "estimate", "low", "high"
    )


def _compute_bootstrap_bounds(
    match_stats: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Compute ``bounds`` for each career. Only careers split across several buckets shuffle their resample sums."""

    def apply_per_bucket(func, return_type: str) -> Column:
        def process_batch(buckets: pa.Array) -> pa.Array:
            matches = np.column_stack(
                [field.to_numpy() for field in buckets.flatten().flatten()]
            )
            offsets = np.append(0, np.cumsum(buckets.value_lengths().to_numpy()))
            weights = _build_poisson_table()
            return pa.array(
                [
                    func(_compute_resample_sums(matches[start:end], weights, config))
                    for start, end in pairwise(offsets)
                ]
            )

        return F.arrow_udf(process_batch, return_type)("figures")

    def compute_merged_bounds(careers: pa.Array) -> pa.Array:
        sums = (
            careers.flatten().to_numpy().reshape(len(careers), len(_STAT_COLUMNS), -1)
        )
        return pa.array(
            [
                _compute_quantile_bounds(career_sums, config.level)
                for career_sums in sums
            ]
        )

    def group_by_bucket(condition: str) -> DataFrame:
        bucketed = match_stats.filter(condition).selectExpr(
            "*", "pmod(xxhash64(match_id), lots) AS lot"
        )
        stats_expr = f"collect_list(struct(xxhash64({config.seed:d}, match_id) AS draw, {', '.join(_STAT_COLUMNS)}))"
        return (
            repartition_by_key(bucketed, [*_CAREER_KEY, "lot"])
            .groupBy(*_CAREER_KEY, "lot")
            .agg(*to_named_columns(figures=stats_expr))
        )

    single_bucket_bounds = apply_per_bucket(
        lambda sums: _compute_quantile_bounds(sums, config.level), "array<double>"
    )
    partial_sums = group_by_bucket("lots > 1").select(
        *_CAREER_KEY, F.posexplode(apply_per_bucket(np.ravel, "array<long>"))
    )
    total_sums = partial_sums.groupBy(*_CAREER_KEY, "pos").agg(
        *to_named_columns(total="sum(col)")
    )
    merged = total_sums.groupBy(*_CAREER_KEY).agg(
        *to_named_columns(sums="sort_array(collect_list(struct(pos, total))).total")
    )
    multi_bucket_careers = merged.select(
        *_CAREER_KEY, F.arrow_udf(compute_merged_bounds, "array<double>")("sums")
    )
    return (
        group_by_bucket("lots = 1")
        .select(*_CAREER_KEY, single_bucket_bounds.alias("bounds"))
        .union(multi_bucket_careers)
    )


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps each 16-bit random value to a Poisson count with mean 1."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16))


def _compute_resample_sums(
    matches: np.ndarray, weights: np.ndarray, config: BootstrapConfig
) -> np.ndarray:
    """Return the weighted sum of each statistic per resample. Each match's hash seeds its own SplitMix64 sequence."""
    increments = np.arange(1, config.resamples // 4 + 2, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    sums = np.zeros((len(_STAT_COLUMNS), config.resamples), np.int64)
    for start in range(0, len(matches), _MATCH_BATCH_SIZE):
        batch = matches[start : start + _MATCH_BATCH_SIZE]
        bits = batch[:, :1].astype(np.uint64) + increments
        bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
        sums += batch[:, 1:].T @ weights.take(
            (bits ^ bits >> 31).view(np.uint16)[:, : config.resamples]
        )
    return sums


def _compute_quantile_bounds(sums: np.ndarray, level: float) -> np.ndarray:
    """Return a flat array of the lower and upper bound of each measure, in :data:`MEASURES` order."""
    stats = dict(zip(_STAT_COLUMNS, sums))
    bounds = np.full((len(MEASURES), 2), np.nan)
    for index, (_, denominator, scale) in enumerate(MEASURES.values()):
        valid_mask = stats[denominator] != 0
        if valid_mask.any():
            ratios = np.sort(
                scale * stats["runs"][valid_mask] / stats[denominator][valid_mask]
            )
            tail_count = int(len(ratios) * (1 - level) / 2)
            bounds[index] = ratios[tail_count], ratios[-1 - tail_count]
    return bounds.ravel()
