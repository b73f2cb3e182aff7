"""Test change points and skylines against brute force, and confidence intervals against a naive bootstrap."""

import math
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from scorebook.operators import skyline
from scorebook.operators.change_points import detect_career_phases, find_phase_starts
from scorebook.operators.intervals import BootstrapConfig, compute_confidence_intervals
from scorebook.queries import players
from scorebook.queries.definitions import load_query_sql
from scorebook.session import materialize
from tests.building import collect_sorted_rows
from tests.comparison import assert_same_rows, create_duckdb_connection


def segmentation_cost(values: list[int], starts: tuple[int, ...]) -> float:
    squared_error = sum(
        np.var(values[a:b]) * (b - a) for a, b in pairwise((*starts, len(values)))
    )
    return squared_error + (len(starts) - 1) * 2 * math.log(len(values)) * np.var(
        values
    )


def enumerate_segmentations(
    start: int, size: int, min_length: int
) -> list[tuple[int, ...]]:
    splits = range(start + min_length, size - min_length + 1)
    return [
        (start,),
        *(
            (start, *rest)
            for split in splits
            for rest in enumerate_segmentations(split, size, min_length)
        ),
    ]


def reference_phase_starts(values: list[int]) -> tuple[int, ...]:
    """Find the optimal phase starts by dynamic programming over suffixes, using exact fractions."""
    size = len(values)
    prefix_sums = [0, *np.cumsum(values).tolist()]
    penalty = Fraction(2 * math.log(size) * np.var(values))
    best = {size: (0, 0, ())}
    for start in range(size - 5, -1, -1):
        best[start] = min(
            (
                suffix_cost
                + penalty
                - Fraction((prefix_sums[end] - prefix_sums[start]) ** 2, end - start),
                num_phases + 1,
                (start, *starts),
            )
            for end, (suffix_cost, num_phases, starts) in best.items()
            if end - start >= 5
        )
    return best[0][2] if size >= 5 else (0,)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 50, 100]), st.integers(1, 5)),
        min_size=1,
        max_size=5,
    )
)
@example([(0, 5), (1, 1), (2, 5)])
@example([(0, 4), (50, 1), (100, 4), (50, 1), (0, 4)])
def test_phase_starts_match_brute_force_including_ties(segments):
    values = [value for value, length in segments for _ in range(length)]
    costs = {
        starts: segmentation_cost(values, starts)
        for starts in enumerate_segmentations(0, len(values), 4)
    }
    tied = [
        starts for starts in costs if costs[starts] <= min(costs.values()) * (1 + 1e-9)
    ]
    assert tuple(find_phase_starts(np.array(values), 4)) == min(
        tied, key=lambda starts: (len(starts), starts)
    )


@pytest.mark.parametrize("seed", range(6))
def test_pruning_preserves_all_change_points(seed):
    rng = np.random.default_rng(seed)
    values = rng.poisson(np.repeat(rng.choice([1, 2, 4, 9], 9), rng.integers(2, 60, 9)))
    assert tuple(find_phase_starts(values, 5)) == reference_phase_starts(
        values.tolist()
    )


def test_detects_single_change_point_in_long_series():
    starts = find_phase_starts(
        np.random.default_rng(0).poisson(np.repeat([20, 23], [30_000, 20_000])), 5
    )
    assert starts.tolist() == pytest.approx([0, 30_000], abs=20)


def test_careers_are_segmented_in_form_trend_order(spark, any_folder):
    expected = []
    with create_duckdb_connection(any_folder) as connection:
        for discipline, value_column in (("batting", "runs"), ("bowling", "wickets")):
            agg_sql = f"list(match_id ORDER BY match_no), list({value_column} ORDER BY match_no)"
            trend_sql = load_query_sql(f"{discipline}_form_trend")
            careers = connection.sql(
                f"SELECT player_id, {agg_sql} FROM ({trend_sql}) GROUP BY player_id"
            )
            for player_id, match_ids, values in careers.fetchall():
                phases = enumerate(
                    pairwise((*reference_phase_starts(values), len(values))), start=1
                )
                for phase_no, (a, b) in phases:
                    expected.append(
                        (
                            player_id,
                            discipline,
                            phase_no,
                            match_ids[a],
                            match_ids[b - 1],
                            b - a,
                            sum(values[a:b]) / (b - a),
                        )
                    )
    assert_same_rows(
        collect_sorted_rows(players.career_phases(spark, str(any_folder))), expected
    )


@pytest.mark.parametrize("tile_points", [7, skyline.POINTS_PER_TILE])
def test_skyline_returns_non_dominated_points(spark, configure, tile_points):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng, rows = Random(3), []
    for row_id in range(500):
        a, b = rng.randint(-6, 6), rng.randint(-6, 6)
        rows.append(
            (
                row_id,
                rng.choice(["T20", None]),
                a,
                1,
                b,
                rng.randint(1, 2),
                -a - b,
                rng.randint(1, 2),
            )
        )
    # These two fractions are indistinguishable in double precision.
    rows += [
        (500, "", 1, 1, 10**17 + 1, 10**17, 0, 1),
        (501, "", 1, 1, 10**17 + 2, 10**17 + 1, 0, 1),
    ]
    points = {row[:2]: [Fraction(*row[i : i + 2]) for i in (2, 4, 6)] for row in rows}
    expected = [
        (row_id,)
        for (row_id, group), point in points.items()
        if not any(
            key[1] == group
            and other != point
            and all(map(Fraction.__le__, other, point))
            for key, other in points.items()
        )
    ]
    points_df = spark.createDataFrame(
        rows, ["number", "format", *skyline.POINT_COLUMNS]
    )
    assert (
        collect_sorted_rows(
            skyline.compute_skyline(points_df, ["format"], tile_points), "number"
        )
        == expected
    )
    assert len(expected) > 100 and expected[-1] == (501,) and (500,) not in expected


@pytest.fixture(scope="module")
def simulated(spark):
    """Simulate 300 batters with 80 innings each, a mean of 29.5 runs per innings and a 75% dismissal rate."""
    runs_expr = "pmod(xxhash64(id), 60) AS runs"
    dismissed_expr = "pmod(xxhash64(id, 1), 4) > 0 AS dismissed"
    zero_exprs = (
        f"0L AS {name}"
        for name in ("runs_conceded", "wickets", "legal_balls", "sixes", "innings_no")
    )
    columns = (
        "id % 300 AS player_id",
        "id AS match_id",
        "true AS batted",
        runs_expr,
        dismissed_expr,
        "25L AS balls_faced",
        *zero_exprs,
    )
    return materialize(spark.range(24_000).selectExpr(*columns))


def test_intervals_cover_true_rates_and_are_independent_of_partitioning_and_batch_size(
    simulated,
):
    rows = collect_sorted_rows(compute_confidence_intervals(simulated))
    true_rates = {"batting_average": 29.5 / 0.75, "strike_rate": 29.5 * 4}
    covered = [
        low <= true_rates[measure] <= high for _, measure, _, _, low, high in rows
    ]
    assert len(covered) == 600 and np.mean(covered) == pytest.approx(0.95, abs=0.025)
    assert (
        collect_sorted_rows(
            compute_confidence_intervals(
                simulated.repartition(5), replace(BootstrapConfig(), lot_matches=30)
            )
        )
        == rows
    )


def test_interval_bounds_approximate_naive_bootstrap_quantiles(spark, any_folder):
    agg_sql = "sum(COLUMNS(['runs', 'balls_faced', 'runs_conceded', 'wickets', 'legal_balls'])), sum(dismissed) AS outs"
    careers = defaultdict(list)
    rng = np.random.default_rng(0)
    mismatches = []
    with create_duckdb_connection(any_folder) as connection:
        lines_sql = load_query_sql("linked_lines")
        per_match = connection.sql(
            f"SELECT player_id, {agg_sql} FROM ({lines_sql}) GROUP BY player_id, match_id"
        )
        for row in (
            dict(zip(per_match.columns, values)) for values in per_match.fetchall()
        ):
            for measure, scale, numerator, denominator in (
                ("batting_average", 1, "runs", "outs"),
                ("strike_rate", 100, "runs", "balls_faced"),
                ("bowling_average", 1, "runs_conceded", "wickets"),
                ("economy", 6, "runs_conceded", "legal_balls"),
            ):
                if row[numerator] is not None:
                    careers[row["player_id"], measure].append(
                        (scale * row[numerator], row[denominator])
                    )

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            players.measure_intervals(spark, str(any_folder))
        )
    }
    assert actual.keys() == {
        key
        for key, career in careers.items()
        if any(denominator for _, denominator in career)
    }
    for key, (matches, estimate, low, high) in actual.items():
        career = np.array(sorted(careers[key]))
        assert (matches, estimate) == (len(career), np.divide(*career.sum(axis=0)))
        assert (low is None) == (high is None) == (np.count_nonzero(career[:, 1]) < 10)
        if low is not None:
            sums = career[rng.integers(0, len(career), (4000, len(career)))].sum(axis=1)
            quantiles = np.quantile(
                np.divide(*sums[sums[:, 1] > 0].T), [0.005, 0.05, 0.95, 0.995]
            )
            mismatches.append(
                not (
                    quantiles[0] <= low <= quantiles[1]
                    and quantiles[2] <= high <= quantiles[3]
                )
            )
    assert len(mismatches) > 10 and np.mean(mismatches) <= 0.02


def test_empty_input_returns_no_phases_records_or_intervals(spark, frame, simulated):
    empty_df = simulated.limit(0).selectExpr("*", "'' AS name", "'' AS format")
    phases_df = detect_career_phases(empty_df, frame("dim_match", []))
    results = (
        phases_df,
        skyline.find_pareto_optimal_records(empty_df),
        compute_confidence_intervals(empty_df),
    )
    assert [df.collect() for df in results] == [[]] * 3
