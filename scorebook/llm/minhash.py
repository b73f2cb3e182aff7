"""MinHash LSH band keys for finding short benchmark items contained in long documents.

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition converts
the containment threshold to a Jaccard threshold and chooses its own banding. A short item has almost
no Jaccard similarity with a long document, so each partition compares its items with overlapping
document windows only slightly longer than the items. Items shorter than one shingle get separate
partitions, which shingle the documents using the item's word count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.texts import (
    Words,
    sizes_to_offsets,
    normalize_texts,
    mix64,
    offsets_to_group_ids,
    split_alphanumeric_words,
    enumerate_groups,
)

MAX_HASHES = 64

# Maps shingle length to (flat array of shingle hashes, per-text offsets into that array).
ShinglesByLength = dict[int, tuple[np.ndarray, np.ndarray]]

# Matches one character of a script that does not separate words with spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_HASH_MULTIPLIERS = mix64(np.arange(1, MAX_HASHES + 1, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class SearchConfig:
    """Matching criteria and cost limits for the contamination search.

    A document contains an item if it contains at least a ``threshold`` fraction of the item's distinct
    shingles. An item with fewer than ``shingle_words`` words is a single shingle. Words are lowercased
    alphanumeric runs, or single characters in scripts without spaces. ``miss_rate`` bounds the
    false-negative probability for a passage that is no longer than the item and barely reaches the
    threshold; for an exact copy the probability is far lower.

    A benchmark with at most ``broadcast_bytes`` of text is broadcast, and a larger one is joined.
    Both strategies use the same band keys, so they find the same items.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    broadcast_bytes: int = 16 << 20


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` MinHash values each, computed over sliding windows.

    A window spans ``3 * stride`` shingles and advances by ``stride``. Each shingle has ``words`` words.
    With stride 0, every shingle hash is its own key, so there are no false negatives.
    """

    words: int
    stride: int
    bands: int = 1
    rows: int = 1

    def item_keys(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys of whole items and the item index of each key."""
        if not self.stride:
            return hashes, offsets_to_group_ids(offsets)
        keys = list(
            self._keys(
                lambda multiplier: np.minimum.reduceat(
                    hashes * multiplier, offsets[:-1]
                )
            )
        )
        return np.concatenate(keys), np.tile(np.arange(len(offsets) - 1), self.bands)

    def window_keys(
        self, shingles_by_length: ShinglesByLength
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each band, yield the keys of all windows and the document index of each key."""
        hashes, offsets = shingles_by_length[self.words]
        if not self.stride:
            yield hashes, offsets_to_group_ids(offsets)
            return
        chunk_counts = -(-np.diff(offsets) // self.stride)
        doc_idx, chunk_idx = enumerate_groups(chunk_counts)
        # Clamp at the end of each document: a chunk repeats the last shingle, and a window repeats the last chunk.
        positions = (
            offsets[doc_idx] + chunk_idx * self.stride + np.arange(self.stride)[:, None]
        )
        chunks = hashes[np.minimum(positions, offsets[doc_idx + 1] - 1)]
        last_chunk = sizes_to_offsets(chunk_counts)[doc_idx + 1] - 1
        second_chunk, third_chunk = (
            np.minimum(np.arange(len(doc_idx)) + step, last_chunk) for step in (1, 2)
        )

        def compute_minhashes(multiplier: np.unsignedinteger) -> np.ndarray:
            chunk_mins = (chunks * multiplier).min(axis=0)
            return np.minimum(
                chunk_mins,
                np.minimum(chunk_mins[second_chunk], chunk_mins[third_chunk]),
            )

        for keys in self._keys(compute_minhashes):
            yield keys, doc_idx

    def _keys(self, minhash_fn: Callable) -> Iterator[np.ndarray]:
        for multipliers in _HASH_MULTIPLIERS[: self.bands * self.rows].reshape(
            self.bands, self.rows
        ):
            yield sum(minhash_fn(multiplier) * multiplier for multiplier in multipliers)


def shingle(texts: pa.Array, lengths: Iterable[int]) -> ShinglesByLength:
    """Compute the shingle hashes of the full ``texts`` for each shingle length in ``lengths``."""
    words = _words(texts)
    word_hashes = words.hashes()
    return {
        length: words.shingle_hashes(length, word_hashes) for length in set(lengths)
    }


def partition_by_size(
    items: pa.Array, config: SearchConfig
) -> tuple[list[np.ndarray], dict[tuple[int, int], list[int]]]:
    """Return each item's distinct shingles, and the item indices grouped by (shingle length, size bucket).

    The size bucket is the shingle count rounded up to a power of two, or 0 if the item is so repetitive
    that it has too few distinct shingles for its size. Items with no shingles belong to no group.
    """
    words = _words(items)
    hashes, offsets = words.shingle_hashes(config.shingle_words, words.hashes())
    shingle_lengths = np.minimum(
        np.diff(words.text_edges), config.shingle_words
    ).tolist()
    distinct_shingles = [
        np.unique(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]
    items_by_size: dict[tuple[int, int], list[int]] = {}
    for item_idx in np.flatnonzero(np.diff(offsets)):
        max_size = 1 << int(offsets[item_idx + 1] - offsets[item_idx] - 1).bit_length()
        items_by_size.setdefault(
            (
                shingle_lengths[item_idx],
                max_size if len(distinct_shingles[item_idx]) > max_size // 2 else 0,
            ),
            [],
        ).append(item_idx)
    return distinct_shingles, items_by_size


def choose_banding(
    shingle_words: int, min_size: int, max_size: int, config: SearchConfig
) -> Banding:
    """Return the most selective banding that meets the miss rate for items of ``min_size`` to ``max_size`` shingles."""
    stride = max_size // 2
    min_overlap = config.threshold * min_size
    if stride > 1:
        jaccard_threshold = min_overlap / (min_size + 3 * stride - min_overlap)
        for rows in range(4, 0, -1):
            bands = math.ceil(
                math.log(config.miss_rate) / math.log1p(-(jaccard_threshold**rows))
            )
            if bands * rows <= MAX_HASHES:
                return Banding(shingle_words, stride, bands, rows)
    return Banding(shingle_words, stride=0)


def _words(texts: pa.Array) -> Words:
    return split_alphanumeric_words(
        pc.replace_substring_regex(
            normalize_texts(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
    )
