"""Test the pipeline on a synthetic corpus that contains documents for each filtering stage to remove."""

import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scorebook.llm import frames
from scorebook.llm.__main__ import main
from scorebook.llm.corpus import read_table, get_training_texts
from scorebook.session import materialize, side_by_side
from tests.building import collect_sorted_rows
from tests.llm.prose import SYLLABLES, TextGenerator, make_corpus_table

GOOD = range(150)
JUNK = range(150, 210)
WORDLESS = range(210, 213)
COPIES = range(213, 219)
LEAKS = range(219, 222)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    generator = TextGenerator(1)
    languages = [*SYLLABLES] * 74
    benchmark_items = [generator.prose(25, language) for language in SYLLABLES]
    texts = [
        generator.prose(generator.randrange(60, 300), languages[doc_id])
        for doc_id in GOOD
    ]
    texts += [
        generator.junk(generator.randrange(60, 300), languages[doc_id])
        for doc_id in JUNK
    ]
    texts += [None, "", "1234 5678"]
    texts += [*texts[:3], *(text.replace(" ", "  ", 5) for text in texts[:3])]
    texts += [
        f"{generator.prose(100, language)} {item}"
        for language, item in zip(SYLLABLES, benchmark_items)
    ]
    tables = {
        "documents": [
            (doc_id, text, doc_id % 20 and languages[doc_id] or None)
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            (doc_id, int(doc_id in GOOD)) for doc_id in (*GOOD, *JUNK) if doc_id % 7
        ]
        + [(None, 0), (0, None)],
        "benchmark": list(enumerate(benchmark_items)),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(make_corpus_table(name, rows), path / f"{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, folder):
    colliding_columns = (
        f"'kept' AS {name}"
        for name in (
            "score",
            "label",
            "fingerprint",
            "component_id",
            "key",
            "ids",
            "row",
        )
    )
    documents_df = read_table(spark, folder, "documents").selectExpr(
        "*", *colliding_columns
    )
    documents_df = documents_df.union(documents_df.filter("doc_id = 9"))
    remaining_ids = set(range(LEAKS.stop))
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (WORDLESS, JUNK, COPIES, LEAKS)
    ):
        filtered_df = materialize(stage(spark, documents_df, folder))
        remaining_ids -= set(removed_ids)
        assert filtered_df.columns == documents_df.columns and set(
            collect_sorted_rows(filtered_df)
        ) <= set(collect_sorted_rows(documents_df))
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
        } == remaining_ids
        documents_df = filtered_df
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, folder)
    assert collect_sorted_rows(pieces_df.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in GOOD
    ]


def test_end_to_end_run_packs_only_good_documents(spark, folder):
    pieces_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(
        pieces_df.filter("start + length = doc_tokens"), "doc_id"
    ) == [(doc_id,) for doc_id in GOOD]


def test_no_stage_truncates_very_long_texts(spark, folder):
    prose = TextGenerator(2).prose(200_000)
    benchmark_item = read_table(spark, folder, "benchmark").first().text
    texts = {
        1000: "0 " * 600_000 + TextGenerator(3).prose(50),
        1001: prose,
        1002: f"{prose} {benchmark_item}",
    }
    long_documents_df = spark.createDataFrame(
        make_corpus_table("documents", list(texts.items()))
    )
    documents_df = materialize(
        read_table(spark, folder, "documents").union(long_documents_df)
    )
    tasks = (
        lambda stage=stage: stage(spark, documents_df, folder)
        for _, stage in corpus_pipeline.STAGES
    )
    *filtered_dfs, pieces_df = (
        df.filter("doc_id >= 1000") for df in side_by_side(spark, *tasks)
    )

    language_filtered, quality_filtered, deduplicated, decontaminated = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in filtered_dfs
    )
    assert language_filtered == texts and quality_filtered == {
        doc_id: texts[doc_id] for doc_id in (1001, 1002)
    }
    assert (
        deduplicated
        == decontaminated
        == {doc_id: texts[doc_id] for doc_id in (1000, 1001)}
    )
    token_counts = collect_sorted_rows(
        pieces_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert len(token_counts) == 3 and all(
        doc_tokens == packed_tokens > 200_000
        for _, doc_tokens, packed_tokens in token_counts
    )


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = materialize(read_table(spark, folder, "documents").limit(0))
    tasks = (
        lambda stage=stage: stage(spark, empty_df, folder).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert side_by_side(spark, *tasks) == [[]] * 5


def test_packs_same_documents_with_broadcast_joins_disabled(
    spark, configure, folder, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder).filter("start = 0"), "doc_id"
    ) == [(doc_id,) for doc_id in GOOD]


def test_cli_writes_result_to_parquet(spark, folder, tmp_path):
    main(["contaminated_documents", folder, str(tmp_path / "leaks")], spark)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "leaks")), "item_id", "doc_id"
    ) == list(enumerate(LEAKS))


def test_training_data_excludes_held_out_labels(spark):
    df = spark.range(-20, 20).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS toxic"
    )
    training_texts = {text for text, _ in get_training_texts(df, df, "toxic").collect()}
    assert training_texts == {
        str(doc_id)
        for doc_id in range(-20, 20)
        if zlib.crc32(str(doc_id).encode()) % 4 != 2
    }
