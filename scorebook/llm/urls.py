"""URL filtering: explicit allow/block rules first, then logistic regression on hashed character n-grams."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.fitting import Adam, sigmoid
from scorebook.llm.frames import balanced_sample
from scorebook.llm.texts import map_texts, mix64, offsets_to_group_ids, get_utf8_buffers

NGRAM_LENGTHS = (3, 4, 5)
FEATURE_BITS = 18
# This character cannot occur in a host or a path, so it is safe to use as a delimiter.
_BOUNDARY_MARKER = "#"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: np.ndarray
    bias: float

    def block_probability(self, url: Column) -> Column:
        def predict(marked_urls: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(hash_ngrams(marked_urls).times(self.weights) + self.bias)
            )

        return map_texts(_add_boundary_markers(url), predict, "double")


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to ``pages`` without a shuffle.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, the URL
    is blocked when its probability exceeds ``threshold``. A null URL, or one without ``://``, has an
    empty host and path. Rows are classified independently, including duplicates, and empty input
    gives empty output. Existing columns with any of the five names are overwritten.
    """
    host, path = extract_host_and_path(F.col(url))
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == "block"), reverse=True
    )

    def select_first_match(values: list[str]) -> Column:
        cases = [
            F.when(rule.fits(F.col("host"), F.col("path")), value)
            for rule, value in zip(sorted_rules, values)
        ]
        return F.coalesce(*cases, F.lit(None).cast("string"))

    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    scored_df = pages.withColumns(
        {
            "host": host,
            "path": path,
            "block_probability": model.block_probability(F.col(url)),
        }
    )
    return scored_df.withColumns(
        {
            "rule": select_first_match([rule.name for rule in sorted_rules]),
            "verdict": F.coalesce(
                select_first_match([rule.verdict for rule in sorted_rules]),
                model_verdict,
            ),
        }
    )


def fit_url_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 20_000,
    penalty: float = 1e-4,
    steps: int = 150,
) -> UrlModel:
    """Train a model on a sample of at most ``max_examples`` rows with ``url`` and a boolean ``blocked`` label.

    Rows with a null label are ignored and duplicates count once. ``penalty`` is the L2 regularisation
    strength. The intercept is fixed at the sample's log-odds, so a URL with no known n-grams gets the
    base rate. With no training examples, every probability is 0.5.
    """
    examples_df = labelled_df.select(
        _add_boundary_markers(F.col("url")).alias("marked"),
        F.col("blocked").cast("int").alias("label"),
    )
    sample = balanced_sample(examples_df, max_examples)
    weights = np.zeros(1 << FEATURE_BITS)
    labels = sample["label"].to_numpy()
    bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if sample.num_rows:
        features = hash_ngrams(sample["marked"].combine_chunks())
        active_buckets, columns = np.unique(features.columns, return_inverse=True)
        features = replace(features, columns=columns)
        active_weights = weights[active_buckets]
        optimiser = Adam([active_weights])
        for _ in range(steps):
            errors = (sigmoid(features.times(active_weights) + bias) - labels) / len(
                labels
            )
            gradient = np.bincount(
                columns, features.values * errors[features.rows], len(active_buckets)
            )
            optimiser.descend([gradient + penalty * active_weights], rate=0.1)
        weights[active_buckets] = active_weights
    return UrlModel(weights.astype(np.float32), bias)


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path. Both stop at ``?`` or ``#``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.count
        ).astype(float)


def hash_ngrams(marked_urls: pa.Array) -> SparseRows:
    """Hash the character n-grams of ``#host##path#`` strings into sparse features.

    Host and path use different hash seeds and are normalised to equal weight regardless of length.
    """
    code_points = np.frombuffer(
        get_utf8_buffers(marked_urls)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    offsets = np.append(
        np.flatnonzero(code_points == ord(_BOUNDARY_MARKER))[::2], len(code_points)
    )
    part_ids = offsets_to_group_ids(offsets)
    remaining_chars = offsets[part_ids + 1] - np.arange(len(part_ids))
    hashes = (part_ids % 2).astype(np.uint64) << 32
    ngram_part_ids = []
    columns = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = mix64(hashes + np.roll(code_points, 1 - length))
        if length in NGRAM_LENGTHS:
            ngram_part_ids.append(part_ids[remaining_chars >= length])
            columns.append(hashes[remaining_chars >= length] >> (64 - FEATURE_BITS))
    part_ids = np.concatenate(ngram_part_ids)
    return SparseRows(
        len(marked_urls),
        part_ids // 2,
        np.concatenate(columns).astype(np.int32),
        np.bincount(part_ids)[part_ids] ** -0.5,
    )


def _add_boundary_markers(url: Column) -> Column:
    host, path = extract_host_and_path(url)
    return F.concat(
        F.lit(_BOUNDARY_MARKER),
        host,
        F.lit(_BOUNDARY_MARKER * 2),
        F.lower(path),
        F.lit(_BOUNDARY_MARKER),
    )
