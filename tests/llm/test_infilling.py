"""Test split points computed from chunk summaries against splitting a plain token list."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorebook.llm import chunks, queries
from scorebook.llm.chunks import ChunkCache
from scorebook.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tests.building import read_table, collect_sorted_rows
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    make_documents_df,
    get_executed_plan,
)

TOKEN_PATTERN = re.compile("[A-Za-z]+|[^A-Za-z]")
RESULT_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")


def reference_infilling_example(doc_id: int | str, text: str) -> tuple:
    tokens = TOKEN_PATTERN.findall(text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    split_draw_a, split_draw_b, infill_draw, order_draw = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or infill_draw % 100 >= 90:
        return len(tokens), "plain", None, None, text
    start, end = sorted(
        draw % (len(tokens) + 1) for draw in (split_draw_a, split_draw_b)
    )
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    if order_draw % 100 < 20:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("max_chunk_bytes", [1, 3, chunks.MAX_CHUNK_BYTES])
@pytest.mark.parametrize("capacity", [0, 2000, chunks.CACHE_CAPACITY_BYTES])
def test_token_offsets_are_correct_when_chunks_split_words_and_characters(
    monkeypatch, max_chunk_bytes, capacity
):
    monkeypatch.setattr(chunks, "MAX_CHUNK_BYTES", max_chunk_bytes)
    texts = (
        [TextGenerator(1).prose(30, language) for language in SYLLABLES]
        + [text or "" for text in EDGE_CASE_TEXTS]
        + ["a", "", "b", ""]
    )
    cache = ChunkCache(capacity)
    tokens = [TOKEN_PATTERN.findall(text) for text in texts]
    for _ in range(2):
        chunked = cache.chunk(pa.array(texts))
        assert (
            chunked.token_counts().tolist() == list(map(len, tokens))
            and cache.used <= capacity
        )
        for count in range(max(map(len, tokens)) + 1):
            actual = chunked.chars_in_first(np.minimum(count, chunked.token_counts()))
            assert actual.tolist() == [
                len("".join(doc_tokens[:count])) for doc_tokens in tokens
            ]


def test_shared_passage_hits_cache_at_any_offset():
    generator, cache = TextGenerator(2), ChunkCache()
    passage = generator.prose(20_000)
    passage_chunk_count = len(cache.chunk(pa.array([passage])).chunks)
    for word_count in range(1, 11):
        cache.chunk(
            pa.array(
                [
                    f"{generator.prose(word_count)} {passage} {generator.prose(word_count)}"
                ]
            )
        )
    assert (
        passage_chunk_count > 200
        and cache.misses <= passage_chunk_count + 10 * 4
        and cache.hits >= 10 * (passage_chunk_count - 3)
    )


def test_chunks_are_bounded_and_independent_of_hash_slice_size(monkeypatch):
    data = np.frombuffer(
        (TextGenerator(3).prose(5000) + "a" * 20_000).encode(), np.uint8
    )
    expected_offsets = chunks.find_chunk_offsets(data, np.array([0, len(data)]))
    monkeypatch.setattr(chunks, "SLICE_BYTES", 50)
    assert (
        chunks.find_chunk_offsets(data, np.array([0, len(data)])) == expected_offsets
    ).all()
    assert np.diff(expected_offsets).max() == chunks.MAX_CHUNK_BYTES


def test_edge_cases_match_reference_and_round_trip(spark):
    marker_like_texts = [
        "a <P> b",
        "<M>",
        "<S <P <M> >",
        "<P",
        "S> <",
        "<<S P> M>",
        "🙂",
    ]
    texts = [*EDGE_CASE_TEXTS, *marker_like_texts] * 15 + [
        TextGenerator(4).prose(400_000, "south")
    ] * 3
    documents = make_documents_df(spark, texts).selectExpr(
        "nullif(doc_id - 20, 4) AS doc_id", "text"
    )
    colliding_columns = (
        f"'own' AS {name}" for name in ("form", "N", "row", "cuts", "digest", "`a.b`")
    )
    examples = fill_in_middle(
        documents.union(documents.limit(0)).selectExpr("*", *colliding_columns)
    )
    assert examples.columns == [
        "doc_id",
        "text",
        "row",
        "cuts",
        "digest",
        "a.b",
        *RESULT_COLUMNS,
    ]
    assert (
        "Exchange" not in get_executed_plan(examples)
        and get_executed_plan(examples).count("ArrowEvalPython") == 1
    )

    rows = (
        examples.union(examples)
        .withColumn("restored", restore_original_text(F.col("output"), F.col("form")))
        .collect()
    )
    assert len(rows) == 2 * len(texts) and {row.form for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    for row in rows:
        expected = reference_infilling_example(
            "" if row.doc_id is None else row.doc_id, row.text or ""
        )
        assert tuple(
            row[name] for name in RESULT_COLUMNS
        ) == expected and row.restored == (row.text or "")
    assert fill_in_middle(documents.limit(0)).collect() == []


def test_custom_config_round_trips_and_invalid_markers_are_rejected(spark):
    config = InfillingConfig(
        seed=2,
        percent=100,
        suffix_first_percent=100,
        markers=("[pre]", "[suf]", "[mid]"),
    )
    examples = fill_in_middle(
        make_documents_df(spark, [TextGenerator(5).prose(50) + " <P>"] * 20), config
    )
    assert (
        examples.filter(
            restore_original_text(F.col("output"), F.col("form"), config)
            == F.col("text")
        ).count()
        == 20
    )
    assert collect_sorted_rows(
        examples.selectExpr("form", "left(output, 5)").distinct()
    ) == [("spm", "[suf]")]
    for markers in (("|p|", "|s|", "|m|"), ("<P>", "<P>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError, match="overlap"):
            InfillingConfig(markers=markers)


def test_infilling_digests_query_matches_reference(spark, data_folder):
    expected = []
    for row in read_table(data_folder / "sf0.01", "documents"):
        *split_metadata, output = reference_infilling_example(
            row["doc_id"], row["text"] or ""
        )
        expected.append(
            (
                row["doc_id"],
                *split_metadata,
                *(sha256(t.encode()).hexdigest() for t in (output, row["text"] or "")),
            )
        )
    assert collect_sorted_rows(
        queries.infilling_digests(spark, str(data_folder / "sf0.01"))
    ) == sorted(expected)
