"""Join and union helpers shared by the other operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns

# A broadcast hash table of this many match ids takes about 100 MB.
MAX_BROADCAST_MATCHES = 2_000_000

Filter = Callable[[DataFrame], DataFrame]

_COALESCE_MAX_PARTITIONS = 2**31 - 1


def look_up(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup ``table`` with one row per key.

    Spark broadcasts the table if its runtime size allows, and otherwise splits skewed partitions
    across tasks. Skew handling only applies if both sides come directly from the join's own shuffle,
    which is not the case for a table that was just grouped by the join key.
    """
    return rows.join(
        clear_partitioning(table), on if isinstance(on, str) else list(on), how
    )


def clear_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the partitioning key from the query planner without changing the partitions."""
    return rows.coalesce(_COALESCE_MAX_PARTITIONS)


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a ``table`` with several rows per match, so each task gets only its partition and can spill.

    Spark would otherwise estimate its size from the Parquet files and broadcast a hash table over ten times that size.
    """
    return table.hint("merge")


def broadcast_if_small(per_match: DataFrame) -> DataFrame:
    """Count a narrow table with one row per match, and mark it for broadcast if it is small enough.

    Spark would otherwise estimate its size from the source files and shuffle the much larger side of the join.
    """
    return (
        F.broadcast(per_match)
        if per_match.count() <= MAX_BROADCAST_MATCHES
        else per_match
    )


def plan_match_filters(matches: DataFrame) -> tuple[Filter, Filter]:
    """Return pre- and post-aggregation filters, of which one restricts rows to ``matches`` and the other is a no-op.

    This counts ``matches``. A small set is broadcast to the scans, so no other match is aggregated or shuffled.
    A large set is joined after aggregation, since joining earlier would shuffle the raw deliveries.
    """
    match_ids = matches.selectExpr("match_id")
    if match_ids.count() <= MAX_BROADCAST_MATCHES:
        return (
            lambda rows: rows.join(F.broadcast(match_ids), "match_id", "left_semi"),
            unfiltered,
        )
    return unfiltered, lambda rows: rows.join(match_ids, "match_id")


def unfiltered(rows: DataFrame) -> DataFrame:
    return rows


def get_unambiguous_values(
    rows: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Return each key that has exactly one distinct non-null ``value``, with that value."""
    value_ranges = rows.groupBy(*key).agg(
        *to_named_columns(lowest=f"min({value})", highest=f"max({value})")
    )
    return value_ranges.filter("lowest = highest").selectExpr(
        *key, f"lowest AS {value}"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
