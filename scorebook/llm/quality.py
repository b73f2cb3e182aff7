"""Score document quality from text statistics using kernel ridge regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the normal
equations have a fixed size and can be summed across the partitions of all labelled rows. Isotonic
regression calibrates the ridge scores into probabilities.

A Gaussian kernel does not extrapolate beyond its training data, and word repetition grows with length
even in clean text. A text longer than every training example is therefore measured in passages of at
most the longest example's length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.fitting import Calibration, fit_isotonic
from scorebook.llm.frames import sum_over_batches
from scorebook.llm.texts import (
    ASCII_LOWERCASE_TABLE,
    sizes_to_offsets,
    map_texts,
    mix64,
    offsets_to_group_ids,
    split_words,
    enumerate_groups,
    bincount_by_group,
    get_utf8_buffers,
)
from scorebook.session import materialize

STATISTICS = (
    "log_words",
    "log_word_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "lines_per_word",
    "short_word_share",
    "repeated_word_share",
    "commonest_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
# Keeps passages long enough to measure word repetition, even when the training examples are short.
MIN_PASSAGE_WORDS = 100
# An n-gram of this many words does not recur by chance, at any distance.
COPIED_RUN_WORDS = 16

_LOWER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _BLANK, _CONTINUATION = range(7)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F:
        return _CONTINUATION if byte < 0xC0 else _LOWER
    if character.isalnum():
        return (
            _DIGIT
            if character.isdigit()
            else _CAPITAL if character.isupper() else _LOWER
        )
    return (
        _BLANK
        if character.isspace()
        else _PUNCTUATION if character in ".,;:?'\"()-" else _SYMBOL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus a constant intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.ones((len(statistics), len(self.phases) + 1))
        features[:, 1:] = (
            np.cos(statistics @ self.frequencies + self.phases)
            * (2 / len(self.phases)) ** 0.5
        )
        return features


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model.

    ``passage_words`` is the word count of the longest training example, but at least :data:`MIN_PASSAGE_WORDS`.
    """

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration
    passage_words: int

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text would be labelled 1."""

        def predict(texts: pa.Array) -> pa.Array:
            statistics = compute_document_statistics(texts, self.passage_words)
            return pa.array(self.calibration(self.features(statistics) @ self.weights))

        return map_texts(text, predict, "double")


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) to ``documents`` without a shuffle.

    Texts are never truncated, and null text is scored as empty. Duplicate rows are kept, empty input
    produces no rows, and existing ``score`` or ``predicted`` columns are overwritten.
    """
    scored_df = documents.withColumn("score", model.score(text_col))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_high_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter to the rows whose ``text`` scores at least ``threshold``, leaving them unchanged."""
    return documents.filter(model.score("text") >= threshold)


def fit_quality_model(
    labelled_df: DataFrame,
    *,
    dimensions: int = 256,
    bandwidth: float = 8.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows of ``text`` and ``label`` whose label is 0 or 1. If there are none, every score is 1.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. The calibration is fitted
    on leave-one-out scores, which ridge regression gives in closed form, so no holdout set is needed.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(compute_document_statistics(texts).T), STATISTICS
        )

    statistics_col = map_texts(
        "text", compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )
    training_df = materialize(
        labelled_df.filter("label IN (0, 1)").select(
            statistics_col.alias("statistics"), "label"
        )
    )
    stddev_cols = (F.stddev_pop(f"statistics.{name}") for name in STATISTICS)
    max_words, *stddevs = training_df.select(
        F.expr("bigint(round(expm1(max(statistics.log_words))))"), *stddev_cols
    ).first()
    # Floor the standard deviation so that a near-constant statistic does not outweigh all the others.
    length_scales = bandwidth * np.array([max(stddev or 0, 0.05) for stddev in stddevs])
    rng = np.random.default_rng(seed)
    features = FourierFeatures(
        rng.normal(size=(len(STATISTICS), dimensions)) / length_scales[:, None],
        rng.uniform(0, 2 * np.pi, dimensions),
    )

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = features(_matrix(batch["statistics"]))
        return design_matrix.T @ np.column_stack(
            [design_matrix, batch["label"].to_numpy()]
        )

    equations = sum_over_batches(
        training_df, compute_normal_equations, (dimensions + 1, dimensions + 2)
    )
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
    inverse = np.linalg.pinv(
        equations[:, :-1] + penalty * np.eye(dimensions + 1), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def predict_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        design_matrix = features(_matrix(statistics))
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        return pa.array(
            (design_matrix @ weights - leverage * label.to_numpy()) / (1 - leverage)
        )

    scored_df = training_df.select(
        F.arrow_udf(predict_leave_one_out, "double")("statistics", "label").alias(
            "score"
        ),
        "label",
    )
    calibration = fit_isotonic(scored_df, -0.5, 1.5, default=1.0)
    return QualityModel(
        features, weights, calibration, max(max_words or 0, MIN_PASSAGE_WORDS)
    )


def compute_document_statistics(
    texts: pa.Array, passage_words: int = 2**31
) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per full text, with all zeros for an empty text.

    Non-ASCII characters count as lowercase letters. Each text is split evenly into the fewest passages
    of at most ``passage_words`` words. ``log_words`` is based on the mean passage length; see
    :func:`_count_word_repeats` for how passages affect the repetition statistics.
    """
    data, offsets = get_utf8_buffers(texts)
    class_counts = bincount_by_group(
        np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8),
        offsets,
        _CONTINUATION + 1,
    ).T
    visible_counts = class_counts[:_BLANK].sum(axis=0)
    letter_counts = class_counts[_LOWER] + class_counts[_CAPITAL]

    words = split_words(texts, ASCII_LOWERCASE_TABLE)
    word_counts = np.diff(words.text_edges)
    text_idx = offsets_to_group_ids(words.text_edges)
    codes = words.encoded()[1].astype(np.uint64)
    is_doubled = (codes[1:] == codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    word_repeats, top_word_repeats, trigram_repeats = _count_word_repeats(
        codes, word_counts, passage_counts
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_text_idx = pc.list_parent_indices(lines).to_numpy()[is_nonempty]
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[is_nonempty]

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    statistics = {
        "log_words": np.log1p(word_counts / passage_counts),
        "log_word_length": np.log1p(safe_divide(visible_counts, word_counts)),
        "letter_share": safe_divide(letter_counts, visible_counts),
        "capital_share": safe_divide(class_counts[_CAPITAL], letter_counts),
        "digit_share": safe_divide(class_counts[_DIGIT], visible_counts),
        "punctuation_share": safe_divide(class_counts[_PUNCTUATION], visible_counts),
        "symbol_share": safe_divide(class_counts[_SYMBOL], visible_counts),
        "lines_per_word": safe_divide(count_per_text(line_text_idx), word_counts),
        "short_word_share": safe_divide(
            count_per_text(text_idx[np.diff(words.edges) <= 4]), word_counts
        ),
        "repeated_word_share": safe_divide(word_repeats, word_counts),
        "commonest_word_share": safe_divide(top_word_repeats, word_counts),
        "doubled_word_share": safe_divide(
            count_per_text(text_idx[1:][is_doubled]), word_counts
        ),
        "repeated_trigram_share": safe_divide(trigram_repeats, word_counts),
        "repeated_line_share": safe_divide(
            _count_repeats(line_text_idx, line_codes, len(texts))[0],
            count_per_text(line_text_idx),
        ),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _count_word_repeats(
    codes: np.ndarray, word_counts: np.ndarray, passage_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count repeats of all words, of the most frequent word and of trigrams, summed over each text's passages.

    The word and trigram counts are at least the number of repeated long n-grams in the full text, so
    repetition with a period longer than one passage is still detected.
    """
    text_idx, passage_idx = enumerate_groups(passage_counts)
    passage_sizes = (word_counts[text_idx] + passage_idx) // passage_counts[text_idx]
    passage_repeats = *_count_repeats(
        offsets_to_group_ids(sizes_to_offsets(passage_sizes)), codes, len(passage_sizes)
    ), _count_repeated_ngrams(codes, passage_sizes, 3)
    word_repeats, top_word_repeats, trigram_repeats = (
        np.bincount(text_idx, counts, len(word_counts)) for counts in passage_repeats
    )
    # Skip single-passage texts, where a repeated long n-gram is already counted as repeated trigrams.
    is_split = passage_counts > 1
    long_ngram_repeats = _count_repeated_ngrams(
        codes[np.repeat(is_split, word_counts)],
        word_counts * is_split,
        COPIED_RUN_WORDS,
    )
    return (
        np.maximum(word_repeats, long_ngram_repeats),
        top_word_repeats,
        np.maximum(trigram_repeats, long_ngram_repeats),
    )


def _count_repeated_ngrams(
    codes: np.ndarray, group_sizes: np.ndarray, n: int
) -> np.ndarray:
    """Count the n-grams that duplicate an earlier one within each consecutive group of ``codes``."""
    group_ids = offsets_to_group_ids(sizes_to_offsets(group_sizes))
    num_ngrams = max(len(codes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for position, multiplier in enumerate(
        mix64(np.arange(1, n + 1, dtype=np.uint64)) | 1
    ):
        ngram_hashes += codes[position : position + num_ngrams] * multiplier
    is_within_group = group_ids[:num_ngrams] == group_ids[n - 1 :]
    return _count_repeats(
        group_ids[:num_ngrams][is_within_group],
        mix64(ngram_hashes[is_within_group]) >> 24,
        len(group_sizes),
    )[0]


def _count_repeats(
    group_ids: np.ndarray, codes: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each group, return how many 40-bit codes duplicate an earlier one and the maximum repeats of any one code."""
    keys, counts = np.unique(
        group_ids << 40 | codes.astype(np.int64), return_counts=True
    )
    max_repeats = np.zeros(num_groups, np.int64)
    np.maximum.at(max_repeats, keys >> 40, counts - 1)
    return np.bincount(keys >> 40, counts - 1, num_groups), max_repeats


def _matrix(statistics: pa.StructArray) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in statistics.flatten()])
