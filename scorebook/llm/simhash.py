"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

Documents with the same fingerprint are collapsed into one node before any comparison. Fingerprints
are then bucketed so that every close pair shares a bucket, and each bucket emits one edge per member
rather than one per pair. The near-duplicate groups are the connected components of those edges.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.bit_slices import find_close_pairs
from scorebook.llm.frames import join_lookup
from scorebook.llm.texts import (
    ASCII_LOWERCASE_TABLE,
    map_texts,
    split_words,
    bincount_by_group,
)
from scorebook.operators.components import connected_components
from scorebook.operators.joins import look_up, union_by_name
from scorebook.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 2048
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text_col: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Text is
    split on ASCII whitespace and A-Z is lowercased. Shingles join words with single spaces, and
    repeated shingles count every time. A text with fewer than ``shingle_words`` words forms one
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ASCII_LOWERCASE_TABLE)
        start_words, stop_words, offsets = words.shingles(shingle_words)
        data = words.data.tobytes()
        hash_fn = xxhash.xxh64_intdigest
        spans = zip(words.edges[start_words].data, (words.edges[stop_words] - 1).data)
        hashes = np.fromiter(
            (hash_fn(data[start:end], HASH_SEED) for start, end in spans),
            "<u8",
            len(start_words),
        )
        bit_counts = np.hstack(
            [
                bincount_by_group(byte, offsets, 256) @ _BYTE_TO_BITS
                for byte in hashes.view(np.uint8).reshape(-1, 8).T
            ]
        )
        majority_bits = 2 * bit_counts > np.diff(offsets)[:, None]
        return pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return map_texts(text_col, compute_fingerprints, "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to a near-duplicate group.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` and ``component_fingerprint``. Fingerprints
    are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and ``component_fingerprint`` is that document's fingerprint.

    Texts without words share fingerprint 0 and therefore one group. Duplicate rows are preserved,
    other columns are ignored, and a null id represents a group only if the group has no non-null id.
    Empty input returns no rows.
    """
    fingerprints_df = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components_df = connected_components(
        build_fingerprint_edges(distinct_df.select("fingerprint"), max_distance)
    )

    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    leaders_df = members_df.groupBy("component").agg(
        F.expr("min(struct(isnull(doc_id), doc_id, fingerprint)) AS leader")
    )
    node_leaders_df = look_up(components_df, leaders_df, "component").selectExpr(
        "node AS fingerprint", "leader"
    )
    groups_df = distinct_df.join(node_leaders_df, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.fingerprint, fingerprint) AS component_fingerprint",
    )
    return look_up(fingerprints_df, groups_df, "fingerprint").select(
        "doc_id", *groups_df.columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each group of :func:`find_near_duplicate_groups`.

    Exactly one row per group is kept even if ids are null or duplicated; such rows are
    distinguished by fingerprint.
    """
    groups_df = find_near_duplicate_groups(documents, shingle_words, max_distance)
    is_leader = F.expr(
        "doc_id <=> component_id AND fingerprint = component_fingerprint"
    )
    flagged_df = materialize(
        groups_df.select("doc_id", "fingerprint", is_leader.alias("leads"))
    )
    id_stats_df = flagged_df.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or("leads").alias("leads")
    )
    duplicate_ids_df = materialize(id_stats_df.filter("rows > 1 OR NOT leads"))

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            documents, F.col("doc_id"), ids_df.selectExpr("doc_id AS listed"), how
        )

    retained_df = filter_by_ids(duplicate_ids_df, "left_anti")
    ambiguous_ids_df = duplicate_ids_df.filter("leads")
    if ambiguous_ids_df.isEmpty():
        return retained_df
    join_key = F.struct("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    candidates_df = filter_by_ids(ambiguous_ids_df, "left_semi").select(
        join_key.alias("key"), F.struct("*").alias("row")
    )
    leader_keys_df = flagged_df.filter("leads").selectExpr(
        "struct(doc_id, fingerprint) AS key"
    )
    deduplicated_df = candidates_df.groupBy("key").agg(
        F.expr("min_by(row, to_json(row)) AS row")
    )
    return retained_df.union(
        deduplicated_df.join(leader_keys_df, "key", "left_semi").select("row.*")
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build (``node``, ``neighbour``) edges between distinct fingerprints.

    The edges yield the same connected components as the full set of close pairs would.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints, bucket_ends in _iter_complete_buckets(batches):
            roots = _find_component_roots(
                len(fingerprints),
                *find_close_pairs(
                    fingerprints.view(np.uint64), bucket_ends, max_distance
                ),
            )
            has_parent = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {
                    "node": fingerprints[roots[has_parent]],
                    "neighbour": fingerprints[has_parent],
                }
            )

    bucketed_df = assign_buckets(fingerprints_df, max_distance, max_bucket)
    sorted_df = bucketed_df.repartition("mask", "key").sortWithinPartitions(
        "mask", "key", "fingerprint"
    )
    return sorted_df.select("mask", "fingerprint").mapInArrow(
        generate_edges, "node long, neighbour long"
    )


def assign_buckets(
    fingerprints_df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to several (``mask``, ``key``) buckets of at most ``max_bucket`` members.

    Members of a bucket agree on the bits of its mask. If the remaining bits are split into
    ``max_distance + 2`` blocks, close fingerprints agree on at least two blocks, so they also share
    the bucket that adds those two to the mask. Oversized buckets are split this way until none remain.
    """
    if max_distance < 0 or max_bucket < 2 ** (max_distance + 1):
        raise ValueError(
            "max_distance must be at least 0, and max_bucket at least 2 ** (max_distance + 1)"
        )
    pending_df, masks, completed_dfs = (
        fingerprints_df.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.map_from_arrays(
            _long_array_literal(masks),
            F.array(
                *(
                    _long_array_literal(_refine_mask(mask, max_distance))
                    for mask in masks
                )
            ),
        )
        members_df = pending_df.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        members_df = (
            members_df.distinct() if completed_dfs else members_df
        ).withColumn("key", F.expr("fingerprint & mask"))
        oversized_df = materialize(
            members_df.groupBy("mask", "key")
            .count()
            .filter(F.col("count") > max_bucket)
        )
        masks = oversized_df.agg(F.collect_set("mask")).first()[0]
        if masks:
            pending_df = materialize(
                members_df.join(oversized_df, ["mask", "key"], "left_semi")
            )
            members_df = members_df.join(oversized_df, ["mask", "key"], "left_anti")
        completed_dfs.append(members_df)
    return union_by_name(completed_dfs)


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    free_bits = np.left_shift(
        1, np.array([bit for bit in range(64) if not mask >> bit & 1], np.int64)
    )
    block_masks = [
        int(np.bitwise_or.reduce(block))
        for block in np.array_split(free_bits, max_distance + 2)
    ]
    return [mask | left | right for left, right in combinations(block_masks, 2)]


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Re-chunk sorted batches on bucket boundaries, yielding fingerprints and each one's bucket end offset."""
    masks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        keys = fingerprints & masks
        bucket_ends = (
            np.flatnonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])) + 1
        )
        if len(bucket_ends):
            yield fingerprints[: bucket_ends[-1]], np.repeat(
                bucket_ends, np.diff(bucket_ends, prepend=0)
            )
            masks = masks[bucket_ends[-1] :]
            fingerprints = fingerprints[bucket_ends[-1] :]
    if len(fingerprints):
        yield fingerprints, np.full(len(fingerprints), len(fingerprints))


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edges (``src``, ``dst``)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
