"""Test the segment scan against brute force and the toxicity model on held-out texts. All insults are synthetic."""

import math
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import queries
from scorebook.llm.corpus import read_table
from scorebook.llm.lexicon import StoredLexicon
from scorebook.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.building import collect_sorted_rows
from tests.llm.prose import (
    INSULTS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    reference_calibration,
    make_documents_df,
)


def reference_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    spans = combinations_with_replacement(range(start, stop), 2)
    total, _, first, last = max(
        ((sum(scores[a : b + 1]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    return [
        *reference_segments(scores, start, first),
        (first, last, total),
        *reference_segments(scores, last + 1, stop),
    ]


def make_examples(seed: int, count: int) -> list[tuple[str, int]]:
    generator = TextGenerator(seed)
    labels = generator.choices((0, 1), (5, 1), k=count)
    return [
        (
            (generator.abuse if label else generator.prose)(
                generator.randrange(10, 300)
            ),
            label,
        )
        for label in labels
    ]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


@pytest.fixture(scope="module")
def training(spark):
    duplicates = [("grubnik grubwad harmless bystander grubpot", 1)] * 200
    return make_labelled_df(
        spark, [*make_examples(1, 400), *duplicates, (None, 0), ("grubnik", None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(training)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_segment_scan_stays_linear_with_many_segments():
    assert len(find_maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


def test_classifies_held_out_texts(spark, model):
    assert (
        score_toxicity(make_labelled_df(spark, make_examples(2, 300)), model)
        .filter("predicted = label")
        .count()
        >= 297
    )


def test_stems_generalise_and_duplicates_do_not_bias_lexicon(spark, model):
    assert set(model.lexicon.words["term"].to_pylist()) == set(INSULTS)
    texts = [
        TextGenerator(3).abuse(100, ["grubzilla", "grubmonger"]),
        "harmless bystander " * 3,
    ]
    assert collect_sorted_rows(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "predicted"
    ) == [(0, 1), (1, 0)]


def test_locates_all_toxic_passages_in_long_text(spark, model):
    generator = TextGenerator(4)
    passages = [
        "GRUBNIK, grubwad ø «grubpot» grubnik",
        "grubface grubnik\ngrublord grubheap grubbag",
    ]
    text = f"İ🙂 {generator.prose(100_000, 'east')} “{passages[0]}” {generator.prose(100_000)} {passages[1]}"
    scored_row = score_toxicity(
        make_documents_df(spark, ["é before", text]).coalesce(1), model
    ).collect()[1]
    assert [
        text[passage.start : passage.end] for passage in scored_row.passages
    ] == passages
    assert (
        scored_row.predicted == 1
        and scored_row.passages[1].p_value < scored_row.passages[0].p_value < 0.05
    )


def test_edge_case_texts_are_not_toxic(spark, model):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS * 2).selectExpr(
        "*", "'x' AS score", "'y' AS passages"
    )
    assert (
        collect_sorted_rows(
            score_toxicity(documents_df, model), "score", "predicted", "passages"
        )
        == [(0, 0, [])] * 22
    )


def test_stored_and_broadcast_lexicons_give_same_scores_and_passages(
    spark, configure, training, model
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stored_model = fit_toxicity_model(training, broadcast_bytes=0)
    generator = TextGenerator(5)
    assert isinstance(stored_model.lexicon, StoredLexicon)
    long_texts = [f"{generator.prose(150_000)} {generator.abuse(4)}" for _ in range(3)]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        *(text for text, _ in make_examples(6, 200)),
        *[generator.abuse(50, ["grubzilla"])] * 100,
    ]
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS digest", "'y' AS entries", "'z' AS score"
    )
    broadcast_df, joined_df = (
        score_toxicity(documents_df, variant) for variant in (model, stored_model)
    )
    exprs = (
        "doc_id",
        "digest",
        "entries",
        "predicted",
        "round(score, 8)",
        "passages.start",
        "passages.end",
    )
    assert joined_df.columns == broadcast_df.columns and collect_sorted_rows(
        joined_df.selectExpr(*exprs)
    ) == collect_sorted_rows(broadcast_df.selectExpr(*exprs))
    assert broadcast_df.filter("predicted = 1").count() > 120
    assert score_toxicity(make_documents_df(spark, []), stored_model).collect() == []


@pytest.mark.parametrize(("rows", "score"), [([], 0.0), ([("grubnik", 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, score):
    model = fit_toxicity_model(make_labelled_df(spark, rows))
    assert (
        collect_sorted_rows(
            score_toxicity(make_documents_df(spark, ["", "grubnik"]), model), "score"
        )
        == [(score,)] * 2
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    scored_df = queries.document_toxicity(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    metric_exprs = (
        "avg(predicted) FILTER (WHERE toxic = 1)",
        "avg(toxic) FILTER (WHERE predicted = 1)",
    )
    recall, precision = scored_df.filter("held_out").selectExpr(*metric_exprs).first()
    assert recall >= 0.9 and precision >= 0.9


def tokenize(text: str) -> list[regex.Match]:
    return list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text.lower()))


def reference_lexicon(rows: set[tuple[str, int]]):
    """Return a function that maps a word to its log-odds. Counts are stored as (clean, toxic) pairs."""
    doc_freqs, term_freqs, stem_counts = (
        defaultdict(lambda: np.zeros(2)) for _ in range(3)
    )
    for text, label in rows:
        for word, count in Counter(token[0] for token in tokenize(text)).items():
            doc_freqs[word][label] += 1
            term_freqs[word][label] += count
    for word, counts in doc_freqs.items():
        for length in range(3, min(len(word), 9)):
            stem_counts[word[:length]] += counts / counts.sum()
    base_rates = (1 + sum(doc_freqs.values())) / (2 + sum(doc_freqs.values()).sum())

    def log_odds(toxic_rate: float) -> float:
        return math.log(toxic_rate / (1 - toxic_rate) * base_rates[0] / base_rates[1])

    def estimate_rate(counts: np.ndarray, prior: float) -> tuple[float, bool]:
        toxic_rate = (counts[1] + prior) / (counts.sum() + 1)
        log_likelihood_ratio = sum(
            count * math.log(count / counts.sum() / base_rate)
            for count, base_rate in zip(counts, base_rates)
            if count
        )
        return (
            toxic_rate,
            log_likelihood_ratio >= math.log(1 + len(doc_freqs))
            and log_odds(toxic_rate) >= 2,
        )

    def get_stem_rate(word: str) -> float | None:
        return next(
            (
                stem_rates[word[:end]]
                for end in reversed(range(len(word)))
                if word[:end] in stem_rates
            ),
            None,
        )

    stem_rates = {
        stem: estimate_rate(counts, base_rates[1])[0]
        for stem, counts in stem_counts.items()
        if estimate_rate(counts, base_rates[1])[1]
    }
    estimates = {
        word: estimate_rate(counts, get_stem_rate(word) or base_rates[1])
        for word, counts in doc_freqs.items()
    }
    word_rates = {
        word: rate
        for word, (rate, is_significant) in estimates.items()
        if is_significant or get_stem_rate(word)
    }
    clean_oov_rate, toxic_oov_rate = 1 - sum(
        term_freqs[word] for word in word_rates
    ) / (1 + sum(term_freqs.values()))
    oov_log_odds = min(math.log(toxic_oov_rate / clean_oov_rate), -1e-3)
    return lambda word: (
        log_odds(rate)
        if (rate := word_rates.get(word) or get_stem_rate(word))
        else oov_log_odds
    )


def test_scores_and_passages_match_python_reference_model(spark):
    generator = TextGenerator(9)
    texts = [
        (generator.prose if i % 4 else generator.abuse)(generator.randrange(10, 40))
        for i in range(240)
    ]
    # Flip a few labels so that texts labelled clean also contain segments.
    rows = {
        (text, int(i % 4 == 0) ^ (i % 23 == 0)) for i, text in enumerate(texts[:200])
    }
    log_odds = reference_lexicon(rows)

    def find_segments(text: str) -> list[tuple]:
        return reference_segments(
            [log_odds(token[0]) for token in tokenize(text)], 0, len(tokenize(text))
        )

    clean_texts = [text for text, label in rows if not label]
    background_scores = [
        1,
        *(total for text in clean_texts for _, _, total in find_segments(text)),
    ]
    segment_rate = len(background_scores) / (
        1 + sum(len(tokenize(text)) for text in clean_texts)
    )

    def score_text(text: str) -> tuple[float, list[tuple]]:
        tokens, evidence, passages = tokenize(text), 0, []
        for first, last, total in find_segments(text):
            e_value = (
                segment_rate
                * len(tokens)
                * math.exp(-total / np.mean(background_scores))
            )
            if (p_value := 1 - math.exp(-e_value)) <= 0.2:
                evidence -= math.log(e_value)
                passages.append(
                    pytest.approx(
                        (tokens[first].start(), tokens[last].end(), total, p_value)
                    )
                )
        return evidence, passages

    calibrate = reference_calibration(
        [(score_text(text)[0], label) for text, label in rows], 0, 100
    )
    model = fit_toxicity_model(
        spark.createDataFrame(sorted(rows), "text string, label int"), significance=0.2
    )
    scored_rows = score_toxicity(make_documents_df(spark, texts[200:]), model).collect()
    for row in scored_rows:
        evidence, passages = score_text(row.text)
        assert (
            row.score == pytest.approx(calibrate(evidence), abs=1e-5)
            and list(map(tuple, row.passages)) == passages
        )
    assert {row.predicted for row in scored_rows} == {0, 1}
