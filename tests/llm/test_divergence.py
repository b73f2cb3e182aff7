"""Test the transducer against a sorted list, and the source audit against a pure Python reference."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import divergence, queries
from scorebook.llm.divergence import AuditConfig, audit_sources
from scorebook.llm.texts import sizes_to_offsets
from scorebook.llm.transducer import Transducer
from tests.building import read_table, collect_sorted_rows
from tests.llm.prose import EDGE_CASE_TEXTS, TextGenerator

spaced_words = st.text("abé中", min_size=1, max_size=5).map(
    lambda word: f"{word} ".encode()
)
SMALL_CHUNK_OPTIONS = {"segment_bytes": 300, "tile_sources": 2, "tile_terms": 50}


def reference_audit(rows: list[tuple], min_documents: int = 10) -> list[tuple]:
    languages = defaultdict(lambda: defaultdict(list))
    result = []
    for lang, source, text in rows:
        lowered = (text or "").encode().lower().decode()
        languages[lang or ""][source or ""].append(
            re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        )
    for lang, sources in languages.items():
        all_documents = [terms for documents in sources.values() for terms in documents]
        doc_frequencies = Counter(
            term for terms in all_documents for term in set(terms)
        )
        vocabulary = {
            term
            for term, doc_count in doc_frequencies.items()
            if doc_count >= min_documents
        }

        def compute_term_shares(documents: list[list[str]]) -> tuple[Counter, dict]:
            counts = Counter(
                term for terms in documents for term in terms if term in vocabulary
            )
            smoothed_total = counts.total() + 2 * len(vocabulary)
            return counts, {
                term: 1 + 10**9 * (counts[term] + 2) // smoothed_total
                for term in vocabulary
            }

        overall, by_source = compute_term_shares(all_documents)[1], {
            source: compute_term_shares(documents)
            for source, documents in sources.items()
        }
        for source, (counts, p) in by_source.items():
            pair_scores = {
                other: sum(
                    (p[term] - q[term]) ** 2 // (p[term] + q[term])
                    for term in vocabulary
                )
                for other, (_, q) in by_source.items()
                if other != source
            }
            term_scores = {
                t: (p[t] - overall[t]) ** 2 // (p[t] + overall[t])
                for t in counts
                if p[t] > overall[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, 10),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                result += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, start=1)
                ]
    return sorted(result)


@settings(deadline=None, database=None)
@given(st.sets(spaced_words, max_size=30), st.lists(spaced_words, max_size=30))
def test_transducer_is_minimal_and_ranks_match_sorted_list(terms, extra_words):
    terms = sorted(terms)
    transducer = Transducer.from_bytes(Transducer.of(terms).to_bytes())
    words = terms + extra_words
    ranks, is_known = transducer.walk(
        np.frombuffer(b"".join(words), np.uint8),
        sizes_to_offsets(list(map(len, words)))[:-1],
    )
    assert list(zip(ranks, is_known)) == [
        (bisect_left(terms, word), word in terms) for word in words
    ]

    prefixes = {term[:length] for term in terms for length in range(len(term) + 1)}
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in terms if term.startswith(prefix))
        for prefix in prefixes
    }
    assert not terms or transducer.states == len(suffix_sets)


def test_transducer_rejects_unsorted_terms():
    with pytest.raises(ValueError, match="ascending"):
        Transducer.of([b"b ", b"a "])


@pytest.mark.parametrize(
    "limits",
    [{}, SMALL_CHUNK_OPTIONS, {**SMALL_CHUNK_OPTIONS, "broadcast_bytes": 0}],
    ids=["whole", "segments", "joined"],
)
def test_audit_matches_reference_on_edge_cases(spark, configure, limits):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    generator = TextGenerator(1)
    sources = ["hot", "hot", "hot", "é", "z", "Z", "", None]
    rows = [
        (lang, generator.choice(sources), generator.prose(40, lang))
        for lang in ("north", "south", "east") * 60
    ]
    rows += [
        (lang, source, text)
        for lang in ("north", None)
        for source in ("odd", "twin", "")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        ("north", "silent", None),
        ("south", "long", generator.prose(250_000, "south")),
        ("alone", "one", "a a"),
    ]
    rows += [
        ("rare", "one", "seen once"),
        ("rare", "other", "12"),
        *[("ties", "one", "b é a c Z")] * 3,
    ]
    rows += [("ties", "other", "the " * 9)] * 3
    documents = spark.createDataFrame(rows, "lang string, source string, text string")
    with_colliding_columns = documents.selectExpr(
        "*", *(f"0 AS {name}" for name in ("count", "term", "ordinal", "rank", "p"))
    )
    assert collect_sorted_rows(
        audit_sources(with_colliding_columns, AuditConfig(min_documents=3, **limits))
    ) == reference_audit(rows, 3)


@pytest.mark.parametrize("broadcast_bytes", [-1, 0])
def test_empty_input_returns_no_rows(spark, broadcast_bytes):
    documents = spark.createDataFrame([], "lang string, source string, text string")
    assert (
        audit_sources(documents, AuditConfig(broadcast_bytes=broadcast_bytes)).collect()
        == []
    )


def test_term_shares_stay_exact_when_products_exceed_64_bits(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 3 * 10**13 + 1]
    counts_df = spark.createDataFrame(
        [(n, 10**14, 7) for n in counts],
        "count long, occurrences long, kept_terms long",
    )
    expected = [(1 + 10**9 * (count + 2) // (10**14 + 14),) for count in counts]
    assert (
        collect_sorted_rows(counts_df.selectExpr(divergence._term_share("count")))
        == expected
    )


def test_source_divergences_query_matches_reference(spark, data_folder):
    rows = [
        (row["lang"], row["source"], row["text"])
        for row in read_table(data_folder / "sf0.01", "documents")
    ]
    assert (
        collect_sorted_rows(
            queries.source_divergences(spark, str(data_folder / "sf0.01"))
        )
        == reference_audit(rows)
        != []
    )
