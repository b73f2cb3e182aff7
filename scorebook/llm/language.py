"""Language identification with a byte-level convolutional neural network.

Filters of several widths are convolved over a window of UTF-8 bytes, max-pooled and fed into a
softmax layer. Each text is split into overlapping windows, whose probabilities are averaged,
weighted by the letters in each window. Letters from scripts not seen in training lower the score
of every language.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.fitting import SCORE_DECIMALS, Adam
from scorebook.llm.frames import MAX_LABELS, balanced_sample
from scorebook.llm.texts import (
    SPACE,
    normalize_texts,
    map_texts,
    enumerate_groups,
    get_utf8_buffers,
    sanitize_text,
)

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
# Windows per forward pass, kept small so that the activations fit in the CPU cache.
BATCH_WINDOWS = 96
# A script is supported if it exceeds this share of the letters in at least one language's examples.
MIN_SCRIPT_SHARE = 1e-3

_LETTER = r"\p{L}"
_FIRST_LEAD_BYTE = 0xC0
_LETTERS_ONLY_TABLE = bytes(
    byte if chr(byte).isalpha() or byte > 0x7F else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN classifier. ``filters`` holds one [kernel offset, byte, filter] array per width.

    A letter's UTF-8 lead byte identifies its script. ``foreign`` lists the lead bytes of unsupported scripts.
    """

    languages: tuple[str, ...]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    foreign: tuple[int, ...] = ()

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its probability (``score``)."""
        return map_texts(text, self._predict, "lang_pred string, score double")

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Compute the feature maps [position, window, filter]. One-hot convolution reduces to summed table lookups."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.filters:
            output_length = WINDOW_BYTES - len(kernel) + 1
            feature_maps.append(
                kernel[0].take(bytes_by_position[:output_length], axis=0)
            )
            for offset in range(1, len(kernel)):
                feature_maps[-1] += kernel[offset].take(
                    bytes_by_position[offset : offset + output_length], axis=0
                )
        return feature_maps

    def classify(self, feature_maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's max-pooled ReLU activations and its language probabilities."""
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _predict(self, texts: pa.Array) -> pa.Array:
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            windows, text_ids = build_byte_windows(texts)
            batches = np.split(
                windows, range(BATCH_WINDOWS, len(windows), BATCH_WINDOWS)
            )
            probabilities = np.vstack(
                [self.classify(self.responses(batch))[1] for batch in batches]
            )
            weighted = probabilities * (windows != SPACE).sum(axis=1, keepdims=True)
            votes = np.add.reduceat(
                weighted, np.searchsorted(text_ids, np.arange(len(texts)))
            )
            has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            ) & votes.any(axis=1)
            language_ids[has_letters] = votes[has_letters].argmax(axis=1)
            scores[has_letters] = votes[has_letters].max(axis=1) / votes[
                has_letters
            ].sum(axis=1)
            scores *= self._share_in_known_scripts(windows, text_ids)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [predictions, scores.round(SCORE_DECIMALS)], ["lang_pred", "score"]
        )

    def _share_in_known_scripts(
        self, windows: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        letter_counts = np.count_nonzero(
            (windows != SPACE) & (windows & 0xC0 != 0x80), axis=1
        )
        window_ids, offsets = np.nonzero(windows >= _FIRST_LEAD_BYTE)
        unsupported_counts = np.bincount(
            window_ids[np.isin(windows[window_ids, offsets], self.foreign)],
            minlength=len(windows),
        )
        return 1 - np.bincount(text_ids, unsupported_counts) / np.maximum(
            np.bincount(text_ids, letter_counts), 1
        )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from each full text without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    is untrained. Ties go to the language that sorts first. The score decreases, down to 0, with the
    share of non-ASCII letters from unsupported scripts. Duplicate rows are preserved, empty input
    returns no rows, and existing columns with either name are overwritten.
    """
    prediction = model.predict(text_col)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_known_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``min_score`` in a model language. No columns are added.

    An untrained model cannot classify anything, so it only drops texts without letters.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(_LETTER))
    prediction = model.predict("text")
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 8000,
    example_chars: int = 1024,
    max_languages: int = MAX_LABELS,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Texts are deduplicated and split into passages of ``example_chars`` characters. Training uses a
    class-balanced sample of at most ``max_examples`` passages. The job fails if ``lang`` has more
    than ``max_languages`` distinct values, since that suggests the wrong column was supplied.
    """
    examples = split_labelled_passages(labelled_df, example_chars)
    sample = balanced_sample(
        examples,
        max_examples,
        drawn_by=["text_hash", "start"],
        max_labels=max_languages,
    )
    sample = sample.filter(pc.match_substring_regex(sample["text"], _LETTER))
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(seed)
    model = LanguageModel(
        tuple(languages),
        [
            np.float32(rng.normal(0, 0.1, (width, 256, filters_per_width)))
            for width in FILTER_WIDTHS
        ],
        rng.normal(0, 0.1, (filters_per_width * len(FILTER_WIDTHS), len(languages))),
        np.zeros(len(languages)),
    )
    if not model.languages:
        return model
    windows, example_ids = build_byte_windows(sample["text"].combine_chunks())
    _train(model, windows, labels[example_ids], steps, rng)
    return replace(
        model, foreign=_find_unsupported_lead_bytes(windows, labels[example_ids])
    )


def split_labelled_passages(labelled_df: DataFrame, passage_chars: int) -> DataFrame:
    """Split each text into passages (``text``) with their ``label``, keyed by ``text_hash`` and ``start``."""
    sanitized_df = labelled_df.select(
        sanitize_text("text").alias("whole"), F.col("lang").alias("label")
    )
    hashed_df = sanitized_df.withColumn("text_hash", F.xxhash64("whole"))
    exploded_df = hashed_df.selectExpr(
        "*",
        f"explode(sequence(1, greatest(length(whole), 1), {passage_chars:d})) AS start",
    )
    return exploded_df.selectExpr(
        "text_hash",
        "start",
        f"substr(whole, start, {passage_chars:d}) AS text",
        "label",
    )


def build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return byte windows that overlap enough for every filter to cover each text, and each window's text index.

    Letters are lowercased. Everything else, including padding, becomes a space.
    """
    data, offsets = get_utf8_buffers(normalize_texts(texts))
    letters = np.frombuffer(
        data.tobytes().translate(_LETTERS_ONLY_TABLE) + b" " * WINDOW_BYTES, np.uint8
    )
    overlap = max(FILTER_WIDTHS) - 1
    stride = WINDOW_BYTES - overlap
    text_ids, window_indices = enumerate_groups(
        np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
    )
    starts = offsets[text_ids] + window_indices * stride
    return (
        _truncate_windows(
            sliding_window_view(letters, WINDOW_BYTES)[starts],
            offsets[text_ids + 1] - starts,
        ),
        text_ids,
    )


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean cross-entropy with respect to the filters, output weights and bias."""
    feature_maps = model.responses(windows)
    pooled, logit_grads = model.classify(feature_maps)
    logit_grads[np.arange(len(labels)), labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = np.hsplit(
        (logit_grads @ model.output.T) * (pooled > 0), len(model.filters)
    )
    filter_grads = []
    for kernel, feature_map, pooled_grad in zip(
        model.filters, feature_maps, pooled_grads
    ):
        # Max pooling propagates the gradient only to the bytes at each filter's highest activation.
        width, _, num_filters = kernel.shape
        max_positions = feature_map.argmax(axis=0)
        input_bytes = np.stack(
            [
                np.take_along_axis(windows, max_positions + offset, axis=1)
                for offset in range(width)
            ]
        )
        flat_indices = (
            np.arange(width)[:, None, None] * 256 + input_bytes
        ) * num_filters + np.arange(num_filters)
        flat_grad = np.bincount(
            flat_indices.ravel(),
            np.broadcast_to(pooled_grad, flat_indices.shape).ravel(),
            kernel.size,
        )
        filter_grads.append(flat_grad.reshape(kernel.shape))
    return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def _train(
    model: LanguageModel,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with class-balanced sampling, randomly truncating windows to simulate short texts."""
    optimiser = Adam([*model.filters, model.output, model.bias])
    sample_weights = 1 / np.bincount(labels)[labels]
    for step, batch in enumerate(
        rng.choice(
            len(labels), (steps, BATCH_WINDOWS), p=sample_weights / sample_weights.sum()
        )
    ):
        batch_windows = _truncate_windows(
            windows[batch], rng.integers(4, 2 * WINDOW_BYTES, len(batch))
        )
        optimiser.descend(
            compute_gradients(model, batch_windows, labels[batch]),
            rate=0.03 * (1 - step / steps),
        )


def _find_unsupported_lead_bytes(
    windows: np.ndarray, labels: np.ndarray
) -> tuple[int, ...]:
    counts = np.array(
        [
            np.bincount(windows[labels == label].ravel(), minlength=256)
            for label in np.unique(labels)
        ]
    )
    counts[:, SPACE] = counts[:, 0x80:_FIRST_LEAD_BYTE] = 0
    is_supported = (counts > MIN_SCRIPT_SHARE * counts.sum(axis=1, keepdims=True)).any(
        axis=0
    )
    return tuple(
        byte for byte in range(_FIRST_LEAD_BYTE, 256) if not is_supported[byte]
    )


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(WINDOW_BYTES) < lengths[:, None], windows, np.uint8(SPACE)
    )
