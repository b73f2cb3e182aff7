"""Test document statistics and model fitting against reference implementations, and accuracy on held-out texts."""

import math
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm import quality, queries
from scorebook.llm.corpus import read_table
from scorebook.llm.quality import fit_quality_model, keep_high_quality, score_quality
from tests.building import collect_sorted_rows
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    reference_calibration,
    make_documents_df,
)


def make_examples(seed: int, count: int) -> list[tuple[str, int]]:
    generator = TextGenerator(seed)
    labels = generator.choices((0, 1), (1, 3), k=count)
    return [
        (
            (generator.prose if label else generator.junk)(
                generator.randrange(30, 300)
            ),
            label,
        )
        for label in labels
    ]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_labelled_df(
            spark, [*make_examples(1, 300), ("unlabelled", None), ("mislabelled", 7)]
        )
    )


def test_computes_statistics_for_short_text():
    empty_stats, stats, _ = quality.compute_document_statistics(
        pa.array(["", "Go go go go\n\né 42|.\né 42|.", "é 42|. é"])
    )
    assert not empty_stats.any()
    assert dict(zip(quality.STATISTICS, stats)) == pytest.approx(
        {
            "log_words": math.log(9),
            "log_word_length": math.log1p(18 / 8),
            "letter_share": 10 / 18,
            "capital_share": 1 / 10,
            "digit_share": 4 / 18,
            "punctuation_share": 2 / 18,
            "symbol_share": 2 / 18,
            "lines_per_word": 3 / 8,
            "short_word_share": 6 / 8,
            "repeated_word_share": 5 / 8,
            "commonest_word_share": 3 / 8,
            "doubled_word_share": 3 / 8,
            "repeated_trigram_share": 1 / 8,
            "repeated_line_share": 1 / 3,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    features = quality.FourierFeatures(
        rng.normal(size=(3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )
    points = rng.normal(size=(6, 3))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.allclose(features(points) @ features(points).T, 1 + kernel, atol=0.03)


def test_weights_satisfy_ridge_normal_equations(model):
    texts, labels = zip(*make_examples(1, 300))
    design_matrix = model.features(quality.compute_document_statistics(pa.array(texts)))
    assert np.allclose(
        design_matrix.T @ (design_matrix @ model.weights - labels)
        + 0.03 * model.weights,
        0,
        atol=1e-6,
    )


def test_classifies_unseen_junk_and_prose(spark, model):
    test_df = make_labelled_df(spark, make_examples(2, 300))
    assert score_quality(test_df, model).filter("predicted = label").count() >= 294
    assert keep_high_quality(test_df, model).filter("label = 0").isEmpty()


def test_detects_junk_after_clean_prefix(spark, model):
    generator = TextGenerator(3)
    clean_text = generator.prose(200)
    scored_df = score_quality(
        make_documents_df(
            spark, [clean_text, f"{clean_text} {' | '.join(generator.words(800))}"]
        ),
        model,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_classifies_texts_much_longer_than_training_examples(spark, model):
    generator = TextGenerator(5)
    clean_texts = [
        generator.prose(num_words) for num_words in (301, 2000, 30_000, 250_000)
    ]
    repetitive_text = " ".join([generator.prose(1000)] * 100)
    mostly_junk_text = f"{generator.prose(5000)} {' | '.join(generator.words(50_000))}"
    junk_texts = [
        repetitive_text,
        repetitive_text.replace("\n", " "),
        mostly_junk_text,
        *(generator.junk(100_000) for _ in range(4)),
    ]
    scored_df = score_quality(make_documents_df(spark, clean_texts + junk_texts), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == list(
        enumerate([1] * len(clean_texts) + [0] * len(junk_texts))
    )


@pytest.mark.parametrize("passage_words", [1, 7, 40, 500])
def test_repetition_is_counted_per_passage(passage_words):
    def count_repeated_ngrams(words: list, n: int) -> int:
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        return len(ngrams) - len(set(ngrams))

    generator = TextGenerator(6)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generator.prose(333),
        " ".join(generator.words(50) * 4),
        generator.junk(90),
    ]
    for text, stats in zip(
        texts, quality.compute_document_statistics(pa.array(texts), passage_words)
    ):
        words = text.encode().lower().split()
        num_passages, num_words, word_iter = (
            max(math.ceil(len(words) / passage_words), 1),
            max(len(words), 1),
            iter(words),
        )
        passages = [
            list(islice(word_iter, (len(words) + index) // num_passages))
            for index in range(num_passages)
        ]
        expected = dict(zip(quality.STATISTICS, reference_statistics(text))) | {
            "log_words": math.log1p(len(words) / num_passages),
            "repeated_word_share": max(
                sum(count_repeated_ngrams(passage, 1) for passage in passages),
                count_repeated_ngrams(words, 16),
            )
            / num_words,
            "commonest_word_share": sum(
                max(Counter(passage).values(), default=1) - 1 for passage in passages
            )
            / num_words,
            "repeated_trigram_share": max(
                sum(count_repeated_ngrams(passage, 3) for passage in passages),
                count_repeated_ngrams(words, 16),
            )
            / num_words,
        }
        assert dict(zip(quality.STATISTICS, stats)) == pytest.approx(expected)


def test_scores_edge_case_and_very_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, TextGenerator(4).prose(250_000)]
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS score", "2 AS predicted"
    )
    scored_rows = collect_sorted_rows(
        score_quality(documents_df.union(documents_df), model),
        "doc_id",
        "score",
        "predicted",
    )
    assert (
        scored_rows[::2] == scored_rows[1::2]
        and scored_rows[0][1:] == scored_rows[2][1:]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored_rows
    )


@pytest.mark.parametrize(("rows", "score"), [([], 1.0), ([(None, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, score):
    model = fit_quality_model(make_labelled_df(spark, rows))
    assert (
        collect_sorted_rows(
            score_quality(make_documents_df(spark, ["", "words"]), model), "score"
        )
        == [(score,)] * 2
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_accuracy_on_held_out_corpus_documents(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    scored_df = queries.document_quality(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    held_out_count, accuracy = (
        scored_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(predicted = quality))")
        .first()
    )
    assert held_out_count > 80 and accuracy >= 0.96


def reference_statistics(text: str) -> list[float]:
    words = text.encode().lower().split()
    lines = [line for line in text.split("\n") if line]
    visible_chars = [
        character
        for character in text
        if character not in " \t\n\v\f\r\x1c\x1d\x1e\x1f"
    ]
    letters = [
        character
        for character in visible_chars
        if character.isalpha() or not character.isascii()
    ]
    num_digits, num_punctuation = (
        sum(character in charset for character in visible_chars)
        for charset in ("0123456789", ".,;:?'\"()-")
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    word_level_counts = (
        len(lines),
        sum(len(word) <= 3 for word in words),
        len(words) - len(set(words)),
        max(Counter(words).values(), default=1) - 1,
        sum(map(bytes.__eq__, words, words[1:])),
        len(trigrams) - len(set(trigrams)),
    )
    return [
        math.log1p(len(words)),
        math.log1p(len(visible_chars) / max(len(words), 1)),
        len(letters) / max(len(visible_chars), 1),
        sum("A" <= letter <= "Z" for letter in letters) / max(len(letters), 1),
        *(
            count / max(len(visible_chars), 1)
            for count in (
                num_digits,
                num_punctuation,
                len(visible_chars) - len(letters) - num_digits - num_punctuation,
            )
        ),
        *(count / max(len(words), 1) for count in word_level_counts),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]


def test_scores_match_ridge_regression_with_leave_one_out_calibration(spark):
    # Flip every seventh label so that isotonic calibration has violations to pool.
    rows = [
        (text, label ^ (index % 7 == 0))
        for index, (text, label) in enumerate(make_examples(7, 60))
    ]
    train_stats = np.array([reference_statistics(text) for text, _ in rows])
    labels = np.array([label for _, label in rows])
    rng = np.random.default_rng(0)
    frequencies = (
        rng.normal(size=(14, 24))
        / (8 * np.maximum(train_stats.std(axis=0), 0.05))[:, None]
    )
    phases = rng.uniform(0, 2 * math.pi, 24)

    def featurize(statistics) -> list[float]:
        return [1, *(math.sqrt(2 / 24) * np.cos(statistics @ frequencies + phases))]

    def fit_ridge(selection: np.ndarray) -> np.ndarray:
        design_matrix = np.vstack(
            [*map(featurize, train_stats[selection]), math.sqrt(0.03) * np.eye(25)]
        )
        return np.linalg.lstsq(
            design_matrix, np.append(labels[selection], np.zeros(25))
        )[0]

    leave_one_out_scores = [
        featurize(train_stats[index]) @ fit_ridge(np.arange(60) != index)
        for index in range(60)
    ]
    calibrate = reference_calibration(
        list(zip(leave_one_out_scores, labels)), -0.5, 1.5
    )
    weights = fit_ridge(np.arange(60))
    texts = [*EDGE_CASE_TEXTS, *(text for text, _ in make_examples(8, 40))]
    expected = [
        calibrate(featurize(reference_statistics(text or "")) @ weights)
        for text in texts
    ]
    scored_df = score_quality(
        make_documents_df(spark, texts),
        fit_quality_model(make_labelled_df(spark, rows), dimensions=24),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    ] == [(pytest.approx(score, abs=1e-5), int(score >= 0.7)) for score in expected]
