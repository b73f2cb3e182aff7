"""Data profiling for any table: row counts, value distributions and column completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorebook.functions.rates import ratio
from scorebook.functions.sql import quote_identifier, to_named_columns, quote, total
from scorebook.functions.text import ALL_NULL_MARKERS, NullMarkers, trimmed
from scorebook.operators.joins import look_up


def compute_metrics(rows: DataFrame, /, **aggregates: str) -> DataFrame:
    """Compute table-level aggregates as ``metric`` and ``value`` rows. All aggregates must share a data type."""
    return rows.agg(*to_named_columns(**aggregates)).selectExpr(
        unpivot_expr(list(aggregates), "metric")
    )


def unpivot_expr(columns: Sequence[str], label_col: str = "column_name") -> str:
    """Build a ``stack`` expression that unpivots ``columns`` into ``label_col`` and ``value`` rows."""
    stack_args = ", ".join(
        f"{quote(name)}, {quote_identifier(name)}" for name in columns
    )
    return f"stack({len(columns)}, {stack_args}) AS ({label_col}, value)"


def count_rows_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Count rows for each combination of ``columns``, most frequent first."""
    return rows.groupBy(*columns).count().orderBy("count", ascending=False)


def distinct_values(
    rows: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct non-null trimmed values across ``columns`` as ``output_col``."""
    explode_expr = f"explode(array({', '.join(trimmed(quote_identifier(column)) for column in columns)})) AS {output_col}"
    return rows.selectExpr(explode_expr).filter(f"{output_col} IS NOT NULL").distinct()


def compute_value_distribution(
    rows: DataFrame, columns: Sequence[str], count_as: str = "rows"
) -> DataFrame:
    """Return the count and share of each raw value, including null, in each string column."""
    value_counts = (
        rows.selectExpr(unpivot_expr(columns)).groupBy("column_name", "value").count()
    )
    column_totals = value_counts.groupBy("column_name").agg(
        *to_named_columns(size="sum(count)")
    )
    return look_up(value_counts, column_totals, "column_name").selectExpr(
        "column_name",
        "value",
        f"count AS {count_as}",
        f"{ratio('count', 'size')} AS share",
    )


def coverage(
    rows: DataFrame,
    columns: Sequence[str] = (),
    null_markers: NullMarkers = ALL_NULL_MARKERS,
) -> DataFrame:
    """Profile each column, cast to string: filled, missing and distinct counts, and the min and max values."""
    columns = columns or rows.columns
    as_strings = rows.selectExpr(
        *(
            f"string({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in columns
        )
    )
    unpivoted = as_strings.selectExpr(unpivot_expr(columns)).selectExpr(
        "column_name", f"{null_markers.to_null('value')} AS value", "1 AS weight"
    )
    # Zero-weight placeholders ensure every column gets an output row, even if the table is empty.
    placeholders = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({', '.join(map(quote, columns))}))", "string(NULL)", "0"
    )
    profile_aggs = {
        "filled": total("nvl2(value, weight, 0)"),
        "missing": total("nvl2(value, 0, weight)"),
        "distinct_values": "count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return (
        unpivoted.union(placeholders)
        .groupBy("column_name", "value")
        .agg(*to_named_columns(weight="sum(weight)"))
        .groupBy("column_name")
        .agg(*to_named_columns(**profile_aggs))
        .selectExpr("*", f"{ratio('filled', 'filled + missing')} AS coverage")
    )
