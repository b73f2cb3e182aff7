"""Test containment search against a brute-force comparison of all document-item pairs."""

import numpy as np
import pyarrow as pa
import pytest
import regex

from scorebook.llm import contamination, queries
from scorebook.llm.containment_join import partition_items, generate_candidates
from scorebook.llm.contamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from scorebook.llm.key_filter import KeyFilter
from scorebook.llm.minhash import shingle
from tests.building import read_table, collect_sorted_rows
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    get_executed_plan,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(broadcast_bytes=0)], ids=["sent", "joined"]
)


def words_of(text: str | None) -> list[str]:
    return regex.findall(
        r"(?V1)\p{Han}|[[\p{L}\p{M}\p{N}]--\p{Han}]+", (text or "").lower()
    )


def shingles(words: list[str], length: int) -> set[tuple]:
    return set(zip(*(words[start:] for start in range(length))))


def reference_containment(
    documents: list, items: list, threshold: float = 0.8
) -> list[tuple]:
    shingled_items = [
        (item_id, shingles(words, min(len(words), 5)))
        for item_id, words in enumerate(map(words_of, items))
    ]
    lengths = {
        len(ngram) for _, item_shingles in shingled_items for ngram in item_shingles
    }
    shingled_docs = (
        set().union(*(shingles(words, length) for length in lengths))
        for words in map(words_of, documents)
    )
    return [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(shingled_docs)
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
    ]


def make_contaminated_corpus(seed: int, size: int) -> tuple[list[str], list[str]]:
    """Return (documents, items), embedding exact, reformatted, truncated or edited items of varying length in the documents."""
    generator = TextGenerator(seed)
    items = [
        generator.words(length) for length in (*range(5, 24), 36, 37, 68, 69, 300)
    ] + [["again", "and"] * 40]
    documents = []
    for _ in range(size):
        passage = list(generator.choice(items))
        passage = passage[
            : round(len(passage) * generator.choice((1, 1, 0.9, 0.85, 0.8, 0.6)))
        ]
        if generator.random() < 0.3:
            passage[generator.randrange(len(passage))] = "edited"
        quoted = generator.choice((" ", ",\n", "” — “")).join(passage)
        prefix, suffix = (
            generator.prose(generator.choice((0, 7, 300))) for _ in range(2)
        )
        documents.append(
            f"{prefix} {generator.choice((quoted, quoted.upper()))} {suffix}"
        )
    return documents, [" ".join(item) for item in items]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_index_matches_brute_force(threshold):
    documents, items = make_contaminated_corpus(1, 1500)
    index = contamination.index_benchmark(
        pa.array(range(len(items))), pa.array(items), SearchConfig(threshold=threshold)
    )
    matches = index.matches(pa.array(documents)).to_pylist()
    actual = [
        (doc_id, *match.values())
        for doc_id, doc_matches in enumerate(matches)
        for match in doc_matches
    ]
    assert actual == reference_containment(documents, items, threshold)


def test_window_stride_varies_by_item_size_and_unrelated_text_has_no_candidates():
    items = make_contaminated_corpus(2, 0)[1]
    index = contamination.index_benchmark(
        pa.array(range(len(items))), pa.array(items), SearchConfig()
    )
    assert {partition.banding.stride for partition in index.partitions} == {
        0,
        2,
        4,
        8,
        16,
        32,
        64,
        256,
    }
    assert (
        len(
            index.candidates(
                shingle(pa.array([TextGenerator(3).prose(5000, "south")]), [5])
            )[0]
        )
        == 0
    )


@parametrize_join_strategies
def test_short_and_unspaced_items_are_found_inside_long_documents(spark, search):
    # Synthetic benchmark questions.
    items = ["Quixotry?", "capital Peru", "seven times eight", "Who wrote Moby-Dick?"]
    items += [
        "长江的全长是多少公里",
        "日本でいちばん高い山は何ですか",
        "เมืองหลวงของไทยคืออะไร",
        "北京",
    ]
    filler = TextGenerator(7).prose(3000)
    contaminated = [f"{filler} 请问{item.upper()}谢谢 {filler}" for item in items]
    near_misses = [
        f"{filler} quixotryish, capital of Peru, eight times seven, who wrote Moby? 长江的全长 京北"
    ]
    benchmark = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    actual = find_contamination(
        make_documents_df(spark, contaminated + near_misses), benchmark, search
    )
    assert collect_sorted_rows(actual, "doc_id", "item_id", "containment") == [
        (n, n, 1.0) for n in range(len(items))
    ]


def test_broadcast_index_and_join_generate_same_candidates(spark):
    documents, items = make_contaminated_corpus(8, 300)
    items, search = [*items, "vor", "dag fe"], SearchConfig(miss_rate=0.3)
    index = contamination.index_benchmark(
        pa.array(range(len(items))), pa.array(items), search
    )
    index_candidates = list(
        zip(*index.candidates(shingle(pa.array(documents), [1, 2, 5])))
    )

    items_df, bandings = partition_items(
        make_documents_df(spark, items).toDF("item_id", "text"), search
    )
    texts_df = make_documents_df(spark, documents).selectExpr(
        "binary(string(doc_id)) AS digest", "text"
    )
    join_candidates = generate_candidates(texts_df, items_df, bandings)
    assert (
        collect_sorted_rows(
            join_candidates.join(items_df, "item").selectExpr(
                "int(string(digest))", "item_id"
            )
        )
        == index_candidates
    )
    true_matches = {row[:2] for row in reference_containment(documents, items)}
    assert true_matches - set(index_candidates) and set(index_candidates) - true_matches


@parametrize_join_strategies
def test_handles_edge_case_texts_and_match_at_end_of_long_document(spark, search):
    documents, items = make_contaminated_corpus(4, 60)
    documents = [
        *documents,
        *EDGE_CASE_TEXTS,
        f"{TextGenerator(5).prose(200_000)} {items[9]}",
    ]
    items = [*items, *EDGE_CASE_TEXTS]
    benchmark = make_documents_df(spark, items).selectExpr(
        "doc_id AS item_id", "text", "0 AS doc_id"
    )
    corpus = make_documents_df(spark, documents).selectExpr(
        "*", "'x' AS item_id", "'y' AS containment", "'z' AS digest"
    )
    actual = find_contamination(corpus, benchmark.union(benchmark), search)
    expected = reference_containment(documents, items)
    assert (
        collect_sorted_rows(actual.drop("containment")) == expected
        and (len(documents) - 1, 9, 10, 10) in expected
    )
    assert "Exchange" not in get_executed_plan(drop_contaminated(corpus, benchmark))

    clean_ids = set(range(len(documents))) - {row[0] for row in expected}
    clean_df = drop_contaminated(corpus.union(corpus), benchmark, search)
    assert collect_sorted_rows(clean_df, "doc_id", "item_id") == sorted(
        [(doc_id, "x") for doc_id in clean_ids] * 2
    )


@parametrize_join_strategies
def test_handles_null_ids_and_empty_tables(spark, search):
    df = spark.createDataFrame(
        [(None, None, "one two three four five")],
        "doc_id long, item_id long, text string",
    )
    assert collect_sorted_rows(find_contamination(df, df, search)) == [
        (None, None, 1, 1, 1.0)
    ]
    assert find_contamination(df.limit(0), df, search).collect() == []
    assert drop_contaminated(df, df.limit(0), search).count() == 1
    assert (
        drop_contaminated(df, df.selectExpr("item_id", "'...' AS text"), search).count()
        == 1
    )


def test_join_matches_brute_force_with_many_duplicate_documents(spark):
    documents, items = make_contaminated_corpus(6, 1000)
    documents += [f"Quoted: {items[12]}"] * 500
    benchmark = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    actual = find_contamination(
        make_documents_df(spark, documents), benchmark, SearchConfig(broadcast_bytes=0)
    )
    assert collect_sorted_rows(actual.drop("containment")) == reference_containment(
        documents, items
    )


@pytest.mark.parametrize(
    ("max_words", "most_strays"), [(1 << 22, 0.002), (1024, 0.02), (1, 1)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_strays
):
    keys, absent_keys = np.random.default_rng(0).integers(
        0, 1 << 64, (2, 5000), np.uint64
    )
    key_filter = KeyFilter.of(
        spark.createDataFrame(pa.table({"key": keys.view(np.int64)})), max_words
    )
    assert (
        len(key_filter.words) <= max_words
        and key_filter.may_hold(keys).all()
        and key_filter.may_hold(absent_keys).mean() <= most_strays
    )


def test_contaminated_documents_query_matches_reference(spark, data_folder):
    folder = data_folder / "sf0.01"
    documents, items = (
        read_table(folder, table) for table in ("documents", "benchmark")
    )
    pairs = reference_containment(
        [row["text"] for row in documents], [row["text"] for row in items]
    )
    expected = sorted(
        (documents[doc_index]["doc_id"], items[item_index]["item_id"])
        for doc_index, item_index, _, _ in pairs
    )
    assert (
        expected
        and collect_sorted_rows(
            queries.contaminated_documents(spark, str(folder)), "doc_id", "item_id"
        )
        == expected
    )
