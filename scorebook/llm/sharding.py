"""Randomly permute rows into shards of exact sizes, using a single exchange of the rows.

This follows Gustedt, "Efficient sampling of random permutations" (2008). A communication matrix
specifies how many rows each source partition sends to each target. It is sampled from the
hypergeometric distribution induced by a uniform permutation. Each partition permutes its rows and
distributes them according to its row of the matrix, and each target permutes the rows it receives.

A target is a block of consecutive slots in one shard, so no task has to hold an entire shard. A source
partition is a fixed row range of a Parquet file, so a retried task assigns the same rows to the same targets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.texts import sizes_to_offsets
from scorebook.session import materialize

PARTITION_ROWS = 1 << 15
BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class ShardLayout:
    """Splits ``rows`` into ``shards`` that differ in size by at most one, and each shard into blocks of ``block_rows``."""

    rows: int
    shards: int
    block_rows: int

    @property
    def blocks_per_shard(self) -> int:
        return max(-(-self.rows // (self.shards * self.block_rows)), 1)

    def block_sizes(self) -> np.ndarray:
        shard_sizes = (self.rows + np.arange(self.shards)[::-1]) // self.shards
        remaining = shard_sizes[:, None] - self.block_rows * np.arange(
            self.blocks_per_shard
        )
        return remaining.clip(0, self.block_rows).ravel()


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix whose row sums are the sizes in ``sources`` and whose column sums are the sizes in ``targets``.

    The full matrix is never materialized. The sources are bisected recursively, and each bisection splits
    the target counts with a separately seeded draw, so any task can compute any matrix row independently.
    """

    sources: np.ndarray
    targets: np.ndarray
    seed: int

    def line(self, source: int) -> np.ndarray:
        """Return the matrix row for ``source``: the number of rows it sends to each target."""
        counts = self.targets
        low = 0
        high = len(self.sources)
        while high - low > 1:
            middle = (low + high) // 2
            left_counts = draw_hypergeometric(
                counts, int(self.sources[low:middle].sum()), self._random(low, high)
            )
            counts, low, high = (
                (left_counts, low, middle)
                if source < middle
                else (counts - left_counts, middle, high)
            )
        return counts

    def destinations(self, source: int) -> np.ndarray:
        """Return the target of each row in ``source``, randomly assigned according to the counts from :meth:`line`."""
        target_ids = np.repeat(
            np.arange(len(self.targets), dtype=np.int32), self.line(source)
        )
        return self._random(source, source + 1).permutation(target_ids)

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, low, high])


def draw_hypergeometric(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` items without replacement from categories of sizes ``counts`` and return the count per category.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This takes a Bernoulli
    sample first, then corrects the small shortfall or excess by adding or removing items uniformly at
    random. Neither step favours any item, so all subsets of the requested size are equally likely.
    """
    sample_counts = rng.binomial(counts, size / max(int(counts.sum()), 1))
    shortfall = size - int(sample_counts.sum())
    candidate_counts = counts - sample_counts if shortfall > 0 else sample_counts
    chosen_idx = rng.choice(
        int(candidate_counts.sum()), abs(shortfall), replace=False, shuffle=False
    )
    categories = (
        np.searchsorted(sizes_to_offsets(candidate_counts), chosen_idx, "right") - 1
    )
    return sample_counts + np.sign(shortfall) * np.bincount(
        categories, minlength=len(counts)
    )


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    is_stored: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within that shard, in uniformly random order.

    Shard row counts differ by at most one, with the larger shards first. The assignment ignores row
    values, so nulls, empty or very long texts and duplicate rows each get a slot like any other row.
    Empty input produces no rows. Existing ``shard`` or ``slot`` columns are overwritten.

    The rows are first written to shared storage to make their partitions stable. Set ``is_stored`` if
    they come directly from a table: if it is Parquet and no rows are filtered out, it is read in
    place. The same files and ``seed`` give the same order on any cluster.
    """
    if shards < 1 or block_rows < 1:
        raise ValueError(
            "there has to be at least one shard, and room for a row in each block"
        )
    rows = rows.drop("shard", "slot")
    positioned_df, partitions = (
        is_stored
        and _with_storage_positions(rows)
        or _with_storage_positions(materialize(rows))
    )
    partition_keys, partition_sizes = (
        partitions[name].to_numpy() for name in ("partition", "size")
    )
    layout = ShardLayout(int(partition_sizes.sum()), shards, block_rows)
    assign_blocks = _RowAssigner(
        CommunicationMatrix(partition_sizes, layout.block_sizes(), seed), partition_keys
    ).deal

    assigned_df = positioned_df.select(
        "row",
        "place",
        F.arrow_udf(assign_blocks, "source int, block int")("partition", "place").alias(
            "to"
        ),
    )
    repartitioned_df = assigned_df.select("row", "place", "to.*").repartitionById(
        shards * layout.blocks_per_shard, "block"
    )
    random_order_window = Window.partitionBy("block").orderBy(
        F.xxhash64(F.lit(seed), "source", "place"), "source", "place"
    )
    first_slot = F.expr(f"bigint(block % {layout.blocks_per_shard}) * {block_rows}")
    return repartitioned_df.select(
        "row.*",
        F.expr(f"int(block DIV {layout.blocks_per_shard}) AS shard"),
        (first_slot + F.row_number().over(random_order_window) - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new ``folder`` and return the rows read back from it.

    Reading the Parquet files under ``shard=N`` in file name order yields that shard's rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


class _RowAssigner:
    """Assigns rows to target blocks. Rows arrive in file order, so the last partition's assignments are cached."""

    def __init__(self, matrix: CommunicationMatrix, partition_keys: np.ndarray):
        self._matrix = matrix
        self._keys = partition_keys
        self._last = (None, None)

    def deal(self, partition: pa.Array, place: pa.Array) -> pa.Array:
        partition = partition.to_numpy()
        place = place.to_numpy()
        sources, blocks = np.empty((2, len(place)), np.int32)
        for key in np.unique(partition):
            source = np.flatnonzero(self._keys == key).item()
            in_partition = partition == key
            if self._last[0] != source:
                self._last = source, self._matrix.destinations(source)
            sources[in_partition], blocks[in_partition] = (
                source,
                self._last[1][place[in_partition]],
            )
        return pa.StructArray.from_arrays([sources, blocks], ["source", "block"])


def _with_storage_positions(rows: DataFrame) -> tuple[DataFrame, pa.Table] | None:
    """Return each ``row`` with its ``partition`` and index in it (``place``), and each partition's ``size`` in file order.

    Returns None unless every row has a unique position in a Parquet file, with no gaps. Counting reads no
    data columns and collects 16 bytes per partition to the driver, which is less than Spark keeps per task.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed_df = rows.select(
            F.struct("*"), metadata["file_path"], metadata["row_index"]
        ).toDF("row", "file", "position")
    except AnalysisException:
        return None
    row_range_sql = f"position DIV {PARTITION_ROWS} AS stretch"
    row_offset_sql = f"int(position % {PARTITION_ROWS}) AS place"
    positioned_df = indexed_df.selectExpr(
        "row", "file", row_range_sql, row_offset_sql
    ).selectExpr("*", "xxhash64(file, stretch) AS partition")
    # A Spark bitmap has exactly PARTITION_ROWS bits, so one bitmap covers every position in a partition.
    is_contiguous_sql = "bitmap_count(bitmap_construct_agg(place)) = count(*) AND max(place) + 1 = count(*) AS is_whole"
    sizes_df = positioned_df.groupBy("file", "stretch", "partition").agg(
        F.expr("count(*) AS size"), F.expr(is_contiguous_sql)
    )
    partitions = sizes_df.orderBy("file", "stretch").drop("file", "stretch").toArrow()
    return (
        (positioned_df, partitions) if partitions["is_whole"].to_numpy().all() else None
    )
