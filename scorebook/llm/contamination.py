"""Benchmark contamination detection using size-partitioned MinHash containment search.

Band keys (see ``minhash``) generate candidates, and each is verified against all of the document's
shingles. A benchmark whose measured size is small enough is indexed and sent to every task, so the
documents are scanned once and never shuffled. Larger benchmarks fall back to ``containment_join``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.containment_join import join_contained_items
from scorebook.llm.frames import join_lookup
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
    enumerate_groups,
    text_digest,
    sanitize_text,
)
from scorebook.session import materialize


@dataclass(frozen=True)
class SizePartitionIndex:
    """Sorted band ``keys`` and their ``items``. ``present`` is a bitmap that prefilters keys by their low bits."""

    banding: Banding
    keys: np.ndarray
    items: np.ndarray
    present: np.ndarray

    def candidates(self, shingled: ShinglesByLength) -> np.ndarray:
        """Return ``document << 32 | item`` for each document window and item that share a band key."""
        hits = []
        for keys, doc_indices in self.banding.window_keys(shingled):
            prefiltered = np.flatnonzero(self.present[keys & (len(self.present) - 1)])
            starts = np.searchsorted(self.keys, keys[prefiltered])
            hits.append(
                (doc_indices[prefiltered] << 32 | starts)[
                    self.keys.take(starts, mode="clip") == keys[prefiltered]
                ]
            )
        doc_indices, starts = np.divmod(np.unique(np.concatenate(hits)), 1 << 32)
        hit_indices, positions = enumerate_groups(
            np.searchsorted(self.keys, self.keys[starts], "right") - starts
        )
        return (
            doc_indices[hit_indices] << 32 | self.items[starts[hit_indices] + positions]
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """In-memory index of a small benchmark. Item ``i`` has the distinct ``shingles[edges[i] : edges[i + 1]]``."""

    search: SearchConfig
    item_ids: pa.Array
    shingles: np.ndarray
    edges: np.ndarray
    partitions: list[SizePartitionIndex]

    def candidates(self, shingled: ShinglesByLength) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, deduplicated (document, item) candidate pairs from all size partitions."""
        packed_pairs = [partition.candidates(shingled) for partition in self.partitions]
        return np.divmod(
            np.unique(np.concatenate([np.empty(0, np.int64), *packed_pairs])), 1 << 32
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark items contained in each text."""
        shingled = shingle(
            texts, (partition.banding.words for partition in self.partitions)
        )
        doc_indices, item_indices = self.candidates(shingled)
        sizes = np.diff(self.edges)[item_indices]
        shared_counts = np.zeros(len(item_indices), np.int64)
        for doc_index, start, count in zip(
            *np.unique(doc_indices, return_index=True, return_counts=True)
        ):
            by_length = [
                hashes[offsets[doc_index] : offsets[doc_index + 1]]
                for hashes, offsets in shingled.values()
            ]
            doc_shingles = np.sort(np.concatenate(by_length))
            pair_indices, positions = enumerate_groups(sizes[start : start + count])
            item_shingles = self.shingles[
                self.edges[item_indices[start + pair_indices]] + positions
            ]
            is_shared = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            shared_counts[start : start + count] = np.bincount(
                pair_indices[is_shared], minlength=count
            )
        is_match = shared_counts / sizes >= self.search.threshold
        columns = [
            self.item_ids.take(item_indices[is_match]),
            shared_counts[is_match],
            sizes[is_match],
        ]
        entries = pa.StructArray.from_arrays(
            columns, ["item_id", "shared_shingles", "item_shingles"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices[is_match], np.arange(len(texts) + 1)), entries
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains the item's ``text``.

    ``containment`` is ``shared_shingles / item_shingles``, with shingles compared by 64-bit hash. Texts
    are never truncated, and an item shorter than a shingle matches wherever its words appear
    consecutively. Null texts and texts without words match nothing, and an empty input returns no rows.
    Duplicate items count once, duplicate documents are each reported, null ids are reported as null,
    and other columns are ignored.
    """
    items = _distinct_items(benchmark)
    if _is_broadcastable(items, config):
        matches = materialize(
            documents.select("doc_id", F.inline(_contained_items(items, config)))
        )
    else:
        digests = documents.select("doc_id", text_digest("text").alias("digest"))
        matches = digests.join(
            join_contained_items(documents, items, config), "digest"
        ).drop("digest")
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the documents that have no match in :func:`find_contamination`, unchanged."""
    items = _distinct_items(benchmark)
    if _is_broadcastable(items, config):
        return documents.filter(F.size(_contained_items(items, config)) == 0)
    contaminated_digests = materialize(
        join_contained_items(documents, items, config)
        .selectExpr("digest AS listed")
        .distinct()
    )
    return join_lookup(
        documents, text_digest("text"), contaminated_digests, "left_anti"
    )


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    return (
        benchmark.select("item_id", sanitize_text("text").alias("text"))
        .filter("text != ''")
        .distinct()
    )


def _is_broadcastable(items: DataFrame, config: SearchConfig) -> bool:
    return (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) <= config.broadcast_bytes


def _contained_items(items: DataFrame, config: SearchConfig) -> Column:
    """Index a small benchmark and return an array column of the items contained in each row's full ``text``."""
    id_type = items.schema["item_id"].dataType.simpleString()
    item_table = items.toArrow()
    return_type = (
        f"array<struct<item_id: {id_type}, shared_shingles: long, item_shingles: long>>"
    )
    index = index_benchmark(
        item_table["item_id"].combine_chunks(),
        item_table["text"].combine_chunks(),
        config,
    )
    return map_texts("text", index.matches, return_type)


def index_benchmark(
    item_ids: pa.Array, texts: pa.Array, config: SearchConfig
) -> BenchmarkIndex:
    """Index each size partition by band key, or by individual shingle if no banding has sufficient recall."""
    shingle_sets, by_size = partition_by_size(texts, config)
    partitions = []
    for (words, upper), item_indices in by_size.items():
        sizes = [len(shingle_sets[i]) for i in item_indices]
        banding = choose_banding(words, min(sizes), upper, config)
        hashes = np.concatenate([shingle_sets[i] for i in item_indices])
        keys, local_indices = banding.item_keys(hashes, sizes_to_offsets(sizes))
        bitmap = np.zeros(1 << min(len(keys).bit_length() + 5, 23), bool)
        bitmap[keys & (len(bitmap) - 1)] = True
        order = np.argsort(keys)
        partitions.append(
            SizePartitionIndex(
                banding,
                keys[order],
                np.int32(item_indices)[local_indices[order]],
                bitmap,
            )
        )
    shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
    return BenchmarkIndex(
        config,
        item_ids,
        shingles,
        sizes_to_offsets(list(map(len, shingle_sets))),
        partitions,
    )
