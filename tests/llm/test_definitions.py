"""Test the source audit and infilling digests against their reference SQL, on the corpus and on edge cases."""

from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

from scorebook.llm import queries
from scorebook.llm.definitions import INFILLING_DIGESTS_SQL, SOURCE_DIVERGENCES_SQL
from tests.comparison import assert_same_rows, arrow_to_tuples
from tests.llm.prose import EDGE_CASE_TEXTS, make_corpus_table


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write a synthetic corpus with nulls, markers, non-Latin scripts, ties, duplicates and a language with no retained terms."""
    rng = Random(8)
    fragments = [
        "Ab",
        "aB",
        "z",
        "É",
        "é",
        "é",
        "￮",
        "😀",
        "<P>",
        "<M",
        " ",
        " ",
        " ",
        "\n",
        "\x00",
        "_",
        "7",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 9000 + " é" * 60_000,
        *("".join(rng.choices(fragments, k=n % 25)) for n in range(600)),
    ]
    langs = ["en", "", None]
    sources = ["web", "é", None]
    rows = [
        (n, text, rng.choice(langs), rng.choice(sources), 0)
        for n, text in enumerate(texts, start=-9)
    ]
    rows += [
        *rows[-20:],
        (None, "one", "xx", "web", None),
        (2**62, None, "xx", "news", None),
    ]
    folder = tmp_path_factory.mktemp("odd_corpus")
    pq.write_table(make_corpus_table("documents", rows), folder / "documents.parquet")
    return folder


@pytest.mark.parametrize("is_odd", [False, True], ids=["ordinary", "odd"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.source_divergences, SOURCE_DIVERGENCES_SQL),
        (queries.infilling_digests, INFILLING_DIGESTS_SQL),
    ],
    ids=["divergences", "infilling"],
)
def test_query_matches_reference_sql(
    spark, data_folder, odd_corpus, query, statement, is_odd
):
    folder = odd_corpus if is_odd else data_folder / "sf0.01"
    actual = query(spark, str(folder)).toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(statement)
        assert actual.num_rows and actual.column_names == expected.columns
        assert_same_rows(arrow_to_tuples(actual), expected.fetchall())
