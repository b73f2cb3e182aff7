"""Test SimHash fingerprints, bit-sliced Hamming distances and near-duplicate groups against brute-force Python."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from scorebook.llm import queries, simhash
from scorebook.llm.bit_slices import find_close_pairs
from tests.building import read_table, collect_sorted_rows
from tests.llm.prose import EDGE_CASE_TEXTS, TextGenerator, make_documents_df


def fingerprint_by_hand(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_groups(fingerprints: dict[int, int], radius: int = 2) -> dict[int, int]:
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, close_pairs)


def make_fingerprint_cluster(
    rng: Random, size: int, bits: range = range(64)
) -> list[int]:
    """Generate distinct fingerprints within a small Hamming distance of a random center."""
    center = rng.getrandbits(64)
    return list(
        {
            center ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
            for _ in range(size)
        }
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_close_pairs_match_brute_force(radius):
    rng = Random(radius)
    fingerprints = [
        *make_fingerprint_cluster(rng, 250),
        0,
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(40)),
    ]
    boundaries = [1, 64, 70, 199, len(fingerprints)]
    bucket_ends = np.repeat(boundaries, np.diff(boundaries, prepend=0))
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                *find_close_pairs(
                    np.array(fingerprints, np.uint64), bucket_ends, radius
                )
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = Random(1)
    fingerprints = (
        np.array(
            make_fingerprint_cluster(rng, 150)
            + make_fingerprint_cluster(rng, 250, range(40, 64)),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    bucket_sizes_df = (
        simhash.assign_buckets(fingerprints_df, 2, 16).groupBy("mask", "key").count()
    )
    assert bucket_sizes_df.selectExpr(
        "max(count) <= 16 AND max(bit_count(mask)) > 48"
    ).first()[0]
    edges = simhash.build_fingerprint_edges(fingerprints_df, 2, max_bucket=16).collect()
    assert find_connected_components(fingerprints, edges) == reference_groups(
        dict(zip(fingerprints, fingerprints))
    )


def test_groups_edge_case_texts_and_transitive_near_duplicates(spark):
    generator = TextGenerator(2)
    words = generator.words(500)
    texts = [*EDGE_CASE_TEXTS, *[generator.prose(30)] * 40]
    for _ in range(60):
        words[generator.randrange(500)] = "edited"
        texts.append(" ".join(words))
    generator.shuffle(texts)
    fingerprints = dict(enumerate(map(fingerprint_by_hand, texts)))
    groups = reference_groups(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in groups.items()
    )

    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS fingerprint", "'y' AS component_id"
    )
    actual = collect_sorted_rows(
        simhash.find_near_duplicate_groups(documents_df),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert [
        (n, value % 2**64, component_id) for n, value, component_id in actual
    ] == [(n, fingerprints[n], groups[n]) for n in fingerprints]


def test_fingerprint_does_not_truncate_very_long_text(spark):
    text = "first part " * 100_000 + "last " * 300_000
    (fingerprint,) = (
        make_documents_df(spark, [text]).select(simhash.simhash("text")).first()
    )
    assert fingerprint % 2**64 == fingerprint_by_hand("last " * 3)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (TextGenerator(seed).prose(40) for seed in range(4))
    rows = [
        (5, a, 0),
        (2, a, 1),
        (2, a, 1),
        (None, a, 2),
        (5, b, 3),
        (None, c, 4),
        (None, c, 5),
        (9, d, 6),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, listed int")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, c, 4),
        (2, a, 1),
        (5, b, 3),
        (9, d, 6),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_corpus_groups_match_all_pairs_comparison(spark, data_folder):
    folder = data_folder / "sf0.001"
    fingerprints = {
        row["doc_id"]: fingerprint_by_hand(row["text"])
        for row in read_table(folder, "documents")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_groups(fingerprints).items()
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, str(folder))) == expected
