"""Join, sampling and aggregation helpers with bounded cost on the driver and each executor."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.errors import CheckFailed
from scorebook.llm.key_filter import KeyFilter

# A million rows of a few numeric columns fit in a hash table of well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
MAX_LABELS = 1000
# Number of reduce tasks that combine the per-partition partial sums.
REDUCE_PARTITIONS = 16


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough."""
    return F.broadcast(df) if _is_broadcastable(df, max_rows) else df


def join_lookup(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join the text-bearing ``rows`` on ``key`` to the ``listed`` column of a narrow, materialized lookup table.

    The join is null-safe. The lookup table is counted and broadcast if it is small. Otherwise, ``rows``
    is prefiltered with a Bloom filter (:class:`KeyFilter`) so that only possible matches are shuffled.
    """

    def hash_key(column: Column) -> Column:
        return F.xxhash64(column.try_cast(lookup_df.schema["listed"].dataType))

    join_condition = key.eqNullSafe(lookup_df["listed"])
    if _is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), join_condition, how)
    may_match = KeyFilter.of(
        lookup_df.select(hash_key(lookup_df["listed"]).alias("key"))
    ).passes(hash_key(key))
    joined = rows.filter(may_match).join(lookup_df, join_condition, how)
    return joined.union(rows.filter(~may_match)) if how == "left_anti" else joined


def _is_broadcastable(df: DataFrame, max_rows: int | None = None) -> bool:
    return df.count() <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows)


def balanced_sample(
    examples: DataFrame,
    max_rows: int,
    *,
    drawn_by: Sequence[str] = (),
    max_labels: int = MAX_LABELS,
) -> pa.Table:
    """Return a stratified sample of at most ``max_rows`` distinct rows, with an equal quota per non-null ``label``.

    Rows are sampled by a hash of the ``drawn_by`` columns (default: all), so the sample does not depend
    on partitioning. Only sampled rows are shuffled or have their other columns computed. Raises
    ``CheckFailed`` if there are more than ``max_labels`` distinct labels, rather than dropping any.
    """
    examples = examples.filter("label IS NOT NULL")
    label_counts = (
        examples.groupBy("label")
        .count()
        .orderBy("label")
        .limit(max_labels + 1)
        .collect()
    )
    if len(label_counts) > max_labels:
        raise CheckFailed(f"more than {max_labels} different labels")
    if not label_counts:
        return examples.limit(0).toArrow()
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, count in label_counts
            for value in (label, max_rows / len(label_counts) / count)
        )
    )
    sample_key = (
        F.pmod(F.xxhash64(*drawn_by or examples.columns), F.lit(1 << 40))
        / (1 << 40)
        / fractions[F.col("label")]
    )
    return (
        examples.filter(sample_key < 1)
        .distinct()
        .orderBy(sample_key, *examples.columns)
        .limit(max_rows)
        .toArrow()
    )


def sum_over_batches(
    rows: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the float64 arrays that ``term`` returns for each batch of ``rows``.

    Each partition emits one partial sum. A few reduce tasks then accumulate these one at a time.
    """

    def make_partition_reducer(
        batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    ) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(batch_fn, batches))
            if np.ndim(total):
                yield pa.record_batch({"total": [total.tobytes()]})

        return sum_partition

    def merge_partial_sums(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            (np.frombuffer(total.as_buffer()) for total in batch["total"]),
            np.zeros(math.prod(shape)),
        )

    partial_sums = rows.mapInArrow(
        make_partition_reducer(term), "total binary"
    ).repartition(REDUCE_PARTITIONS)
    return merge_partial_sums(
        partial_sums.mapInArrow(
            make_partition_reducer(merge_partial_sums), "total binary"
        ).toArrow()
    ).reshape(shape)
