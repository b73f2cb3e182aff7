"""Find Pareto-optimal records with a three-dimensional skyline query.

Each task first prunes the points dominated within its own partition. The remaining candidates are
compared with each other in tiles, so even the final skyline does not have to fit in a single task.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from scorebook.functions.rates import BALLS_PER_OVER
from scorebook.functions.sql import to_named_columns
from scorebook.operators.joins import look_up, union_by_name
from scorebook.operators.players import CAREER_AGGS
from scorebook.session import materialize

# Pickle this module by value so executors can run the sweep without importing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_TILE = 100_000
MORE, FEWER = -1, 1

# The three measures of each leaderboard, as (preferred direction, numerator, divisor).
LEADERBOARD_MEASURES = {
    "innings_batting": (
        (MORE, "runs", "1"),
        (FEWER, "balls_faced", "1"),
        (MORE, "sixes", "1"),
    ),
    "innings_bowling": (
        (MORE, "wickets", "1"),
        (FEWER, "runs_conceded", "1"),
        (FEWER, "legal_balls", "1"),
    ),
    "career_batting": (
        (MORE, "runs", "1"),
        (MORE, "runs", "dismissals"),
        (MORE, "100 * runs", "balls_faced"),
    ),
    "career_bowling": (
        (MORE, "wickets", "1"),
        (FEWER, "runs_conceded", "wickets"),
        (FEWER, f"{BALLS_PER_OVER} * runs_conceded", "legal_balls"),
    ),
}
# A point is three integer fractions with positive divisors. Lower is better in every dimension.
POINT_COLUMNS = [
    f"{part}_{dimension}"
    for dimension in (1, 2, 3)
    for part in ("numerator", "divisor")
]


def find_pareto_optimal_records(player_innings: DataFrame) -> DataFrame:
    """Return the non-dominated innings and careers for each leaderboard and format.

    ``player_innings`` is the output of ``facts.build_player_innings``, including unlinked rows and ``format``.
    An entry is eligible if its first measure is positive and all three are non-null. Ties are all kept.
    """
    player_innings = materialize(player_innings)
    aggs = {
        name: agg_expr for name, agg_expr in CAREER_AGGS.items() if name != "matches"
    }
    careers = materialize(
        player_innings.filter("player_id IS NOT NULL")
        .groupBy("player_id", "format")
        .agg(*to_named_columns(**aggs))
    )

    def build_entries(leaderboard: str) -> DataFrame:
        source_df = careers if leaderboard.startswith("career") else player_innings
        components = (
            part
            for sign, numerator, divisor in LEADERBOARD_MEASURES[leaderboard]
            for part in (f"{sign} * {numerator}", divisor)
        )
        measure_exprs = {
            f"measure_{n}": f"try_divide({numerator}, {divisor})"
            for n, (_, numerator, divisor) in enumerate(
                LEADERBOARD_MEASURES[leaderboard], 1
            )
        }
        point_exprs = {
            name: f"bigint({part})" for name, part in zip(POINT_COLUMNS, components)
        }
        with_measures = source_df.select(
            "*",
            *to_named_columns(board=f"'{leaderboard}'", **point_exprs, **measure_exprs),
        )
        return with_measures.dropna(subset=list(measure_exprs)).filter("measure_1 > 0")

    non_dominated = compute_skyline(
        union_by_name(map(build_entries, LEADERBOARD_MEASURES)), ["board", "format"]
    )
    id_columns = "board", "format", "player_id", "match_id", "innings_no", "name"
    return non_dominated.select(*id_columns, "measure_1", "measure_2", "measure_3")


def compute_skyline(
    entries: DataFrame,
    group_columns: Sequence[str],
    points_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Return the ``entries`` not dominated on :data:`POINT_COLUMNS` within their group. Null is a valid group key."""

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_skyline: list[pa.RecordBatch] = []
        for batch in batches:
            local_skyline = _filter_non_dominated(
                pa.Table.from_batches([*local_skyline, batch])
            ).to_batches()
            if sum(map(len, local_skyline)) > points_per_tile:
                yield from local_skyline
                local_skyline = []
        yield from local_skyline

    point_key = ["contest", *POINT_COLUMNS]
    keyed_entries = entries.selectExpr(
        "*", f"to_json(struct({', '.join(group_columns)})) AS contest"
    )
    points = keyed_entries.select(point_key).distinct()
    candidates = materialize(points.mapInArrow(prune_partition, points.schema))

    tile_counts = candidates.groupBy("contest").agg(
        *to_named_columns(tiles=f"ceil(count(*) / {points_per_tile:d})")
    )
    tile_expr = f"pmod(xxhash64({', '.join(POINT_COLUMNS)}), tiles)"
    replicated = look_up(candidates, tile_counts, "contest", "inner").selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS met"
    )
    paired = replicated.selectExpr(
        *point_key,
        "tiles",
        f"least({tile_expr}, met) AS low",
        f"greatest({tile_expr}, met) AS high",
    )
    pairwise_skylines = paired.groupBy("contest", "low", "high").applyInArrow(
        _filter_non_dominated, paired.schema
    )
    pareto_front = materialize(
        pairwise_skylines.groupBy(*point_key, "tiles").count().filter("count = tiles")
    )
    return look_up(keyed_entries, pareto_front, point_key, "left_semi").select(
        entries.columns
    )


def _filter_non_dominated(points: pa.Table) -> pa.Table:
    """Return the non-dominated points of each ``contest`` group using a lexicographic sweep.

    In that order a point can only be dominated by an earlier one, so the sweep maintains a 2D Pareto
    front over the second and third dimensions. Distinct fractions of 64-bit integers differ by more
    than 2**-128, so scaling by 2**128 and rounding down keeps comparisons exact.
    """
    columns = [points[name].to_pylist() for name in POINT_COLUMNS]
    scaled = [
        [
            (numerator << 128) // divisor
            for numerator, divisor in zip(*columns[offset : offset + 2])
        ]
        for offset in (0, 2, 4)
    ]
    sort_keys = list(zip(points["contest"].to_pylist(), *scaled))
    skyline_indices = []
    for _, group_indices in groupby(
        sorted(range(len(sort_keys)), key=sort_keys.__getitem__),
        lambda index: sort_keys[index][0],
    ):
        front_y, front_z = [], []
        for (*_, y, z), tied_indices in groupby(group_indices, sort_keys.__getitem__):
            start = end = bisect_right(front_y, y)
            if start == 0 or z < front_z[start - 1]:
                while end < len(front_z) and front_z[end] >= z:
                    end += 1
                front_y[start:end], front_z[start:end] = [y], [z]
                skyline_indices += tied_indices
    return points.take(pa.array(skyline_indices, pa.int64()))
