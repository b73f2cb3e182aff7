"""Containment search using Spark joins, for benchmarks that are too large to broadcast.

Items are joined to document windows on band keys, then candidates are joined on shingles to count
their overlap. Regardless of benchmark size, the documents are scanned twice and no task holds a whole
group in memory. Duplicate texts are searched as one, and a bounded-size Bloom filter drops most keys
before the shuffle.
"""

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.frames import join_lookup
from scorebook.llm.key_filter import KeyFilter
from scorebook.llm.minhash import (
    Banding,
    SearchConfig,
    ShinglesByLength,
    choose_banding,
    shingle,
    partition_by_size,
)
from scorebook.llm.texts import (
    sizes_to_offsets,
    map_texts,
    mix64,
    offsets_to_group_ids,
    iter_slices,
    text_digest,
    sanitize_text,
)
from scorebook.operators.joins import clear_partitioning
from scorebook.session import materialize

# The banding of each size partition, keyed by (shingle length, upper bound on shingle count).
Bandings = dict[tuple[int, int], Banding]


def join_contained_items(
    documents: DataFrame, items: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return ``digest``, ``item_id``, ``shared_shingles`` and ``item_shingles`` per distinct text and contained item."""
    texts = documents.select(
        text_digest("text").alias("digest"), sanitize_text("text").alias("text")
    )
    items, bandings = partition_items(items, config)
    candidates = materialize(generate_candidates(texts, items, bandings))

    def iter_shingles(
        shingled: ShinglesByLength,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (hashes, offsets_to_group_ids(offsets))
            for hashes, offsets in shingled.values()
        )

    candidate_digests = materialize(
        candidates.selectExpr("digest AS listed").distinct()
    )
    candidate_texts = join_lookup(
        texts, F.col("digest"), candidate_digests, "left_semi"
    )
    candidate_texts = clear_partitioning(candidate_texts).dropDuplicates(["digest"])
    text_shingles = _explode_hashes(
        candidate_texts, iter_shingles, "shingle", bandings.values()
    )
    item_shingles = candidates.join(items, "item").selectExpr(
        "digest",
        "item",
        "item_id",
        "bigint(size(shingles)) AS item_shingles",
        "explode(shingles) AS shingle",
    )
    shared = item_shingles.join(text_shingles, ["digest", "shingle"], "left_semi")
    overlaps = shared.groupBy("digest", "item", "item_id", "item_shingles").agg(
        F.count("*").alias("shared_shingles")
    )
    contained = overlaps.filter(
        F.col("shared_shingles") / F.col("item_shingles") >= config.threshold
    )
    return materialize(
        contained.select("digest", "item_id", "shared_shingles", "item_shingles")
    )


def partition_items(
    items: DataFrame, config: SearchConfig
) -> tuple[DataFrame, Bandings]:
    """Return the materialized items and the banding of each size partition.

    Each ``item`` has its ``item_id``, ``shingles`` and size partition. Items without words are dropped.
    """

    def shingle_items(texts: pa.Array) -> pa.Array:
        shingle_sets, by_size = partition_by_size(texts, config)
        partitions = np.zeros((len(texts), 2), np.int64)
        for partition, item_indices in by_size.items():
            partitions[item_indices] = partition
        shingle_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, shingle_sets))),
            np.concatenate(shingle_sets).view(np.int64),
        )
        return pa.StructArray.from_arrays(
            [*partitions.T, shingle_lists], ["words", "upper", "shingles"]
        )

    item_struct = map_texts(
        "text", shingle_items, "words long, upper long, shingles array<long>"
    )
    shingled = (
        items.select("item_id", item_struct.alias("item"))
        .select("item_id", "item.*")
        .filter("size(shingles) > 0")
    )
    materialized = materialize(
        shingled.withColumn("item", F.monotonically_increasing_id())
    )
    min_sizes = (
        materialized.groupBy("words", "upper").agg(F.min(F.size("shingles"))).collect()
    )
    return materialized, {
        (words, upper): choose_banding(words, size, upper, config)
        for words, upper, size in min_sizes
    }


def generate_candidates(
    texts: DataFrame, items: DataFrame, bandings: Bandings
) -> DataFrame:
    """Return the distinct (``digest``, ``item``) pairs where a window of the text shares a band key with the item."""
    item_keys = materialize(_item_band_keys(items, bandings))
    bloom_filter = KeyFilter.of(item_keys)

    def iter_filtered_keys(
        shingled: ShinglesByLength,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for banding in set(bandings.values()):
            for keys, text_indices in banding.window_keys(shingled):
                keys = _join_keys(banding, keys)
                may_match = bloom_filter.may_hold(keys)
                yield keys[may_match], text_indices[may_match]

    probe_keys = _explode_hashes(
        texts, iter_filtered_keys, "key", bandings.values()
    ).distinct()
    return probe_keys.join(item_keys, "key").select("digest", "item").distinct()


def _item_band_keys(items: DataFrame, bandings: Bandings) -> DataFrame:
    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (words, upper), banding in bandings.items():
                partition = batch.filter(
                    pc.and_(
                        pc.equal(batch["words"], words), pc.equal(batch["upper"], upper)
                    )
                )
                if partition.num_rows:
                    hashes = partition["shingles"].flatten()
                    sizes = partition["shingles"].value_lengths()
                    keys, row_indices = banding.item_keys(
                        hashes.to_numpy().view(np.uint64),
                        sizes_to_offsets(sizes.to_numpy()),
                    )
                    keys = _join_keys(banding, keys).view(np.int64)
                    yield pa.record_batch(
                        {"item": partition["item"].take(row_indices), "key": keys}
                    )

    return items.select("item", "words", "upper", "shingles").mapInArrow(
        compute_band_keys, "item long, key long"
    )


def _explode_hashes(
    texts: DataFrame, hash_fn: Callable, output_col: str, bandings: Collection[Banding]
) -> DataFrame:
    """Return one (``digest``, ``output_col``) row per hash.

    ``hash_fn`` takes the shingled texts and yields arrays of hashes with their text indices.
    """
    shingle_lengths = {banding.words for banding in bandings}

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for text_slice in iter_slices(batch["text"]):
                for hashes, text_indices in hash_fn(
                    shingle(text_slice, shingle_lengths)
                ):
                    if len(hashes):
                        digests = batch["digest"].take(row_offset + text_indices)
                        yield pa.record_batch(
                            {"digest": digests, output_col: hashes.view(np.int64)}
                        )
                row_offset += len(text_slice)

    return texts.mapInArrow(explode_batches, f"digest binary, {output_col} long")


def _join_keys(banding: Banding, keys: np.ndarray) -> np.ndarray:
    """Hash band keys into uniformly distributed join keys that match only within a size partition."""
    return mix64(keys + banding.stride)
