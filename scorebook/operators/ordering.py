"""Order-dependent operations: ranking, first row per key, row numbering and running totals.

A window function processes each group in a single task. To handle skew, these functions either
reduce a group before the shuffle or count its rows first and split it into slices if it is too large.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns
from scorebook.operators.joins import broadcast_if_small, look_up
from scorebook.session import materialize

# Maximum group size to sort in a single task. The longest real innings has about 2,000 balls.
MAX_GROUP_ROWS = 50_000


def top_n(rows: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with their ``rank``. Each task emits only its local top rows."""
    rank_col = F.row_number().over(Window.orderBy(*order_by)).alias("rank")
    return rows.orderBy(*order_by).limit(limit).select(rank_col, "*")


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by the SQL sort keys ``order_by``, with their ``rank``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task shuffles at most ``limit`` rows of a skewed group.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)}) AS rank"
    return rows.selectExpr("*", rank_expr).filter(f"rank <= {limit:d}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by the SQL sort keys ``order_by``."""
    return top_n_per_group(rows, key, order_by, 1).drop("rank")


def reduce_to_first_candidates(
    rows: DataFrame, group_cols: Sequence[str], order_bits: Mapping[str, int]
) -> DataFrame:
    """Reduce each group to a few candidate rows that include its first row by the given integer sort columns.

    ``min(struct(...))`` would sort all input rows. Instead, the low bits of the sort columns are
    packed into one number so that a hash aggregate can find the minimum. The remaining high bits, and
    nulls, become part of the grouping key, so values that overflow ``order_bits`` produce extra rows
    but never a wrong result. The bit widths must total at most 63.
    """
    high_bit_exprs = {}
    pack_exprs = []
    unpack_exprs = []
    shift = sum(order_bits.values())
    for name, bits in order_bits.items():
        shift -= bits
        mask = f"{(1 << bits) - 1}L"
        high_bit_exprs[f"{name}_high"] = f"shiftright(bigint({name}), {bits})"
        pack_exprs.append(f"shiftleft(coalesce({name}, 0) & {mask}, {shift})")
        unpack_exprs.append(
            f"shiftleft({name}_high, {bits}) + (shiftright(low_bits, {shift}) & {mask}) AS {name}"
        )
    reduced = rows.groupBy(*group_cols, *to_named_columns(**high_bit_exprs)).agg(
        *to_named_columns(low_bits=f"min({' + '.join(pack_exprs)})")
    )
    return reduced.selectExpr(*group_cols, *unpack_exprs)


def find_oversized_groups(
    rows: DataFrame, group_cols: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the groups that are too large for a window. Pre-aggregated input is sized by its ``row_count`` column."""
    size_expr = "sum(row_count)" if "row_count" in rows.columns else "count(*)"
    return (
        rows.groupBy(*group_cols)
        .agg(*to_named_columns(size=size_expr))
        .filter(f"size > {max_group_rows:d}")
    )


@dataclass(frozen=True)
class Series:
    """Running columns to compute within each ``group`` in ascending ``order``, nulls last.

    The ordering must have no ties. ``position`` names a 1-based row number column.
    ``totals`` maps output columns to non-null integer expressions, summed from the start of the
    group, or over the last ``span`` rows only. ``highest`` maps output columns to expressions whose
    running maximum is computed from the start of the group, ignoring nulls.
    """

    group: Sequence[str]
    order: Sequence[str]
    position: str | None = None
    totals: Mapping[str, str] = field(default_factory=dict)
    span: int | None = None
    highest: Mapping[str, str] = field(default_factory=dict)


def with_running_columns(
    rows: DataFrame,
    group_cols: Sequence[str],
    *series: Series,
    sized_by: DataFrame | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the running columns of every series. Each series must group by ``group_cols`` or a finer grain.

    Group sizes are counted eagerly. Pass ``sized_by`` to count a cheaper DataFrame whose groups are at least
    as large. Groups above ``max_group_rows`` are computed in slices; all others share one shuffle.
    """
    oversized = find_oversized_groups(
        rows if sized_by is None else sized_by, group_cols, max_group_rows
    )
    if oversized.isEmpty():
        return reduce(accumulate_in_windows, series, rows)

    skewed_keys = materialize(oversized.selectExpr(_group_key_expr(group_cols)))
    keyed = rows.selectExpr("*", _group_key_expr(group_cols))
    regular_rows = look_up(keyed, skewed_keys, "_group", "left_anti").drop("_group")
    skewed_rows = look_up(keyed, skewed_keys, "_group", "left_semi").drop("_group")
    return reduce(accumulate_in_windows, series, regular_rows).unionByName(
        reduce(accumulate_in_slices, series, skewed_rows)
    )


def accumulate_in_windows(rows: DataFrame, series: Series) -> DataFrame:
    """Add the running columns of a series using window functions. Each group must fit in a single task."""
    window = _window_spec_sql(series.group, series.order)
    frame = f"ROWS {series.span - 1 if series.span else 'UNBOUNDED'} PRECEDING"
    position_exprs = (
        [f"bigint(row_number() OVER ({window})) AS {series.position}"]
        if series.position
        else []
    )
    sum_exprs = [
        f"sum({expr}) OVER ({window} {frame}) AS {name}"
        for name, expr in series.totals.items()
    ]
    max_exprs = [
        f"max({expr}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name, expr in series.highest.items()
    ]
    return rows.selectExpr("*", *position_exprs, *sum_exprs, *max_exprs)


def accumulate_in_slices(rows: DataFrame, series: Series) -> DataFrame:
    """Add the running columns of a series for groups of any size. An empty ``group`` treats all rows as one group.

    Range partitioning splits each group into consecutive slices, at most one per partition. Each
    slice is accumulated independently and offset by the totals of the preceding slices.
    """
    position_col = series.position or "_position"
    increments = {position_col: "1L", **series.totals}
    partitioned = rows.repartitionByRange(
        *map(F.asc_nulls_last, (*series.group, *series.order))
    )
    # Range bounds are sampled, so materialize to ensure both sides of the join below see the same slices.
    sliced = materialize(
        partitioned.selectExpr(
            "*", _group_key_expr(series.group), "spark_partition_id() AS _slice"
        )
    )

    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_aggs = {name: f"sum({expr})" for name, expr in increments.items()} | {
        name: f"max({expr})" for name, expr in series.highest.items()
    }
    offset_exprs = [
        f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS {name}_start"
        for name in increments
    ]
    offset_exprs += [
        f"max({name}) OVER ({preceding_window}) AS {name}_start"
        for name in series.highest
    ]
    offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(*to_named_columns(**slice_aggs))
        .selectExpr("_group", "_slice", *offset_exprs)
    )

    running_window = f"{_window_spec_sql(('_group', '_slice'), series.order)} ROWS UNBOUNDED PRECEDING"
    running_exprs = [
        f"{name}_start + sum({expr}) OVER ({running_window}) AS {name}"
        for name, expr in increments.items()
    ]
    running_exprs += [
        f"greatest({name}_start, max({expr}) OVER ({running_window})) AS {name}"
        for name, expr in series.highest.items()
    ]
    running = sliced.join(offsets, ["_group", "_slice"]).selectExpr(
        "_group", *rows.columns, *running_exprs
    )
    if series.span:
        running = _to_trailing_totals(
            running, position_col, list(series.totals), series.span
        )
    return running.drop("_group", "_position")


def with_global_row_number(
    rows: DataFrame, group_col: str, position_col: str, output_col: str, after: int = 0
) -> DataFrame:
    """Add a global row number ``output_col``, starting at ``after + 1``, from the 1-based ``position_col`` within each group.

    Only the per-group counts are sorted, not the rows.
    """
    cumulative_counts = accumulate_in_slices(
        rows.groupBy(group_col).count(),
        Series([], [group_col], totals={"_through": "count"}),
    )
    offsets = materialize(
        cumulative_counts.selectExpr(
            group_col, f"{after:d} + _through - count AS _before"
        )
    )
    return rows.join(broadcast_if_small(offsets), group_col).selectExpr(
        f"_before + {position_col} AS {output_col}", *rows.columns
    )


def _to_trailing_totals(
    running: DataFrame, position_col: str, total_cols: list[str], span: int
) -> DataFrame:
    """Convert running totals to trailing totals by subtracting the value from ``span`` rows earlier."""
    lagged = running.selectExpr(
        "_group",
        f"{position_col} + {span} AS {position_col}",
        *(f"{name} AS {name}_before" for name in total_cols),
    )
    trailing_cols = {
        name: F.expr(f"{name} - coalesce({name}_before, 0)") for name in total_cols
    }
    return (
        running.join(lagged, ["_group", position_col], "left")
        .withColumns(trailing_cols)
        .select(running.columns)
    )


def _window_spec_sql(group_cols: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(f'{name} NULLS LAST' for name in order_by)}"


def _group_key_expr(group_cols: Sequence[str]) -> str:
    """Pack the group columns into a struct. Null struct fields compare equal, so it is a null-safe join key."""
    return f"struct({', '.join(group_cols) or 'true'}) AS _group"
