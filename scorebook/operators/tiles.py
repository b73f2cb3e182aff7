"""Joins that preserve parallelism when the output is far larger than the inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns
from scorebook.operators.joins import look_up
from scorebook.session import materialize

# Approximate number of rows from each side in one tile (a pair of salt buckets) of a join key.
ROWS_PER_TILE = 500


def repartition_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``key_columns`` into ``spark.sql.shuffle.partitions`` partitions.

    Without an explicit count, AQE coalesces small partitions regardless of how expensive they are to process.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_columns
    )


def repartition_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner sort-merge join, preventing broadcast and partition coalescing."""
    return repartition_by_key(left, on).join(
        repartition_by_key(right, on).hint("merge"), list(on)
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = ROWS_PER_TILE
) -> DataFrame:
    """Run a salted inner join that handles keys skewed on both sides.

    Each key is split into a grid of tiles that are distributed across tasks. A row is hashed to one salt
    on its own side and replicated for every salt on the other, so each pair is produced exactly once.
    """

    def count_tiles(df: DataFrame, salt_column: str) -> DataFrame:
        return df.groupBy(*on).agg(
            *to_named_columns(**{f"{salt_column}s": f"ceil(count(*) / {tile_rows:d})"})
        )

    def add_salts(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        own_salt_expr = f"nvl2({own_salt}s, pmod(xxhash64({', '.join(df.columns)}), {own_salt}s), 0) AS {own_salt}"
        other_salt_expr = (
            f"explode(sequence(0, coalesce({other_salt}s, 1) - 1)) AS {other_salt}"
        )
        return look_up(df, skewed_keys, on).selectExpr(
            *df.columns, own_salt_expr, other_salt_expr
        )

    salt_columns = "_left_tile", "_right_tile"
    # Keep only keys with multiple tiles. They are few enough to broadcast, which avoids shuffling both sides.
    tile_counts = count_tiles(left, salt_columns[0]).join(
        count_tiles(right, salt_columns[1]), list(on), "full"
    )
    skewed_keys = materialize(
        tile_counts.filter(" OR ".join(f"{column}s > 1" for column in salt_columns))
    )
    return repartition_join(
        add_salts(left, *salt_columns),
        add_salts(right, *reversed(salt_columns)),
        [*on, *salt_columns],
    ).drop(*salt_columns)
