"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token is scored by its log-likelihood ratio between toxic and clean documents (see ``lexicon``).
The Ruzzo-Tompa algorithm (1999) finds all maximal segments in linear time. In clean text, the highest
segment score follows an extreme-value distribution (Karlin and Altschul, 1990), which determines the
segments that are significant for a given text length. Their normalized scores are summed and
calibrated against the labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.fitting import Calibration, fit_isotonic
from scorebook.llm.lexicon import Lexicon, StoredLexicon, fit_lexicon
from scorebook.llm.texts import (
    normalize_texts,
    offsets_to_group_ids,
    split_alphanumeric_words,
    get_utf8_buffers,
    sanitize_text,
)
from scorebook.session import materialize

_PASSAGE_FIELDS = {
    "start": "long",
    "end": "long",
    "log_odds": "double",
    "p_value": "double",
}


@dataclass(frozen=True)
class Segments:
    """The maximal segments of a batch of texts, with character offsets. ``tokens`` is each text's token count."""

    tokens: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    log_odds: np.ndarray

    def per_text(
        self, values: pa.Array, selection: np.ndarray | slice = slice(None)
    ) -> pa.Array:
        """Group ``values``, one per selected segment, into one list per text."""
        return pa.ListArray.from_arrays(
            np.searchsorted(self.text[selection], np.arange(len(self.tokens) + 1)),
            values,
        )


@dataclass(frozen=True)
class ExtremeValueParams:
    """Parameters of the null distribution of segment scores.

    A clean text of ``n`` tokens is expected to have ``rate * n * exp(-decay * s)`` segments scoring above ``s``.
    """

    rate: float
    decay: float
    significance: float

    def judge(
        self, token_counts: np.ndarray, text_indices: np.ndarray, log_odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's p-value and, per text, the sum of its significant segments' normalized scores."""
        normalized_scores = self.decay * log_odds - np.log(
            self.rate * token_counts[text_indices]
        )
        p_values = -np.expm1(-np.exp(-normalized_scores))
        return p_values, np.bincount(
            text_indices,
            normalized_scores * (p_values <= self.significance),
            len(token_counts),
        ).astype(float)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon | StoredLexicon
    extremes: ExtremeValueParams
    calibration: Calibration


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, ``passages`` and ``predicted`` (1 if ``score >= threshold``) columns to ``documents``.

    A passage is ``text[start:end]`` in code points, with its ``log_odds`` and ``p_value``. Null and
    empty texts have no passages and get the same score as any other text without passages. Texts are
    never truncated. Duplicate rows are preserved, empty input returns no rows, and existing columns
    with any of the three output names are overwritten. Only a stored lexicon requires a shuffle.
    """
    extreme_params = model.extremes
    calibration = model.calibration

    def score_batch(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
        segments = find_segments(texts, lexicon)
        p_values, raw_scores = extreme_params.judge(
            segments.tokens, segments.text, segments.log_odds
        )
        is_significant = p_values <= extreme_params.significance
        columns = [
            column[is_significant]
            for column in (segments.start, segments.end, segments.log_odds, p_values)
        ]
        passages = segments.per_text(
            pa.StructArray.from_arrays(columns, list(_PASSAGE_FIELDS)), is_significant
        )
        return pa.StructArray.from_arrays(
            [calibration(raw_scores), passages], ["score", "passages"]
        )

    passage_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _PASSAGE_FIELDS.items()
    )
    scored_df = model.lexicon.apply(
        documents,
        text_col,
        score_batch,
        {"score": "double", "passages": f"array<struct<{passage_schema}>>"},
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    labeled_df: DataFrame,
    *,
    prior: float = 1.0,
    min_log_odds: float = 2.0,
    significance: float = 0.05,
    broadcast_bytes: int = 4 << 20,
) -> ToxicityModel:
    """Fit a model on the (``text``, ``label``) rows labeled 0 or 1. If there are none, every score is 0.

    Duplicate examples count once. ``prior`` is the mass of the Dirichlet priors. The lexicon includes
    all significantly toxic words and stems with log-odds of at least ``min_log_odds``. It is broadcast
    if it fits in ``broadcast_bytes`` and joined to the texts otherwise; the scores are the same either way.
    """
    examples_df = labeled_df.filter("label IN (0, 1)").select(
        sanitize_text("text").alias("text"), "label"
    )
    examples_df = materialize(examples_df.distinct())
    lexicon = fit_lexicon(examples_df, prior, min_log_odds, broadcast_bytes)

    def scan_batch(texts: pa.Array, batch_lexicon: Lexicon) -> pa.StructArray:
        segments = find_segments(texts, batch_lexicon)
        return pa.StructArray.from_arrays(
            [segments.tokens, segments.per_text(segments.log_odds)],
            ["tokens", "segments"],
        )

    segments_df = lexicon.apply(
        examples_df, "text", scan_batch, {"tokens": "long", "segments": "array<double>"}
    )
    segments_df = materialize(segments_df.drop("text"))
    # Smooth with one pseudo-segment of score 1, so if clean texts have no segments the decay is that of exact log-odds.
    sum_exprs = (
        "tokens",
        "size(segments)",
        "aggregate(segments, 0D, (total, score) -> total + score)",
    )
    num_tokens, num_segments, total_log_odds = (
        segments_df.filter("label = 0")
        .selectExpr(*(f"1 + ifnull(sum({x}), 0)" for x in sum_exprs))
        .first()
    )
    extreme_params = ExtremeValueParams(
        num_segments / num_tokens, num_segments / total_log_odds, significance
    )

    def compute_raw_scores(
        token_counts: pa.Array, segment_scores: pa.Array
    ) -> pa.Array:
        text_indices = pc.list_parent_indices(segment_scores).to_numpy()
        log_odds = segment_scores.flatten().to_numpy()
        return pa.array(
            extreme_params.judge(token_counts.to_numpy(), text_indices, log_odds)[1]
        )

    scored_df = segments_df.select(
        F.arrow_udf(compute_raw_scores, "double")("tokens", "segments").alias("score"),
        "label",
    )
    return ToxicityModel(
        lexicon, extreme_params, fit_isotonic(scored_df, 0.0, 100.0, default=0.0)
    )


def find_segments(texts: pa.Array, lexicon: Lexicon) -> Segments:
    """Find each text's maximal segments. They start and end on positive-scoring tokens, so only those are visited."""
    normalized_texts = normalize_texts(texts)
    words = split_alphanumeric_words(normalized_texts)
    vocabulary, codes = words.encoded()
    scores = lexicon.log_odds(vocabulary)[codes]
    offsets = words.text_edges
    segments = [
        (text_index, offsets[text_index] + first, offsets[text_index] + last, log_odds)
        for text_index in np.unique(offsets_to_group_ids(offsets)[scores > 0])
        for first, last, log_odds in find_maximal_segments(
            scores[offsets[text_index] : offsets[text_index + 1]]
        )
    ]
    segment_matrix = np.array(segments, float).reshape(-1, 4)
    text_indices, first_words, last_words = segment_matrix[:, :3].T.astype(np.int64)

    data, text_starts = get_utf8_buffers(normalized_texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [
            text_starts[text_indices],
            words.starts[first_words],
            words.starts[last_words] + np.diff(words.edges)[last_words] - 1,
        ]
    )
    text_char_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    return Segments(
        np.diff(offsets),
        text_indices,
        char_starts - text_char_starts,
        char_ends - text_char_starts,
        segment_matrix[:, 3].copy(),
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal scoring subsequence, from left to right."""
    prefix_sums = np.cumsum(np.append(0.0, scores))
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry holds a segment's first and last index, the prefix sums before and after it, and the
    # stack index of the nearest earlier segment with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        first, prev_index = last, len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_sum:
                break
            first, _, start_sum, _, back_pointer = stack[prev_index]
            del stack[prev_index:]
            prev_index = back_pointer
        stack.append((first, last, start_sum, end_sum, prev_index))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]
