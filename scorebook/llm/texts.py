"""Executor-side helpers that process Arrow text batches as arrays of bytes, words and shingles."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the text. Slicing keeps them small regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

SPACE = ord(" ")
_BYTES = [bytes([byte]) for byte in range(256)]

# Translation tables that define word boundaries: any byte mapped to a space is a delimiter.
CASE_PRESERVING_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
ASCII_LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
_ALPHANUMERIC_TABLE = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


def map_texts(
    text_col: Column | str,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column
) -> Column:
    """Apply ``func`` to slices of ``text_col`` as an Arrow UDF, treating nulls as empty strings.

    The corresponding rows of ``extra_cols`` are passed to ``func`` as additional arguments.
    """

    def compute_batch(batch: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results, offset = [], 0
        for texts in iter_slices(batch):
            results.append(
                func(
                    texts, *(array.slice(offset, len(texts)) for array in extra_arrays)
                )
            )
            offset += len(texts)
        return pa.concat_arrays(results)

    return F.arrow_udf(compute_batch, return_type)(sanitize_text(text_col), *extra_cols)


def sanitize_text(text_col: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the replacement character."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def text_digest(text_col: Column | str) -> Column:
    """Return a 128-bit content hash to use as a join key, independent of document ids."""
    return F.unhex(F.substring(F.sha2(sanitize_text(text_col), 256), 1, 32))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array. An oversized value gets its own slice, unsplit."""
    offsets, start = get_utf8_buffers(values)[1], 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield values[start:stop]
        start = stop


def get_utf8_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-copy data buffer and its offsets: value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    _, offsets_buffer, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, offset_dtype)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets; the inverse of :func:`get_utf8_buffers`."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (np.int32(offsets), data))],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    offsets = sizes_to_offsets(sizes)
    group_ids = offsets_to_group_ids(offsets)
    return group_ids, np.arange(len(group_ids)) - offsets[group_ids]


def bincount_by_group(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Count occurrences of the values 0 to ``num_bins - 1`` in each group, returning one row per group."""
    num_groups = len(offsets) - 1
    flat_indices = np.repeat(np.arange(num_groups) * num_bins, np.diff(offsets))
    flat_indices += values
    return np.bincount(flat_indices, minlength=num_groups * num_bins).reshape(
        num_groups, num_bins
    )


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, each stored with one trailing space.

    Word ``i`` is ``data[edges[i]:edges[i + 1]]`` and starts at byte offset ``starts[i]`` of the
    concatenated input texts. Text ``t`` contains words ``text_edges[t]:text_edges[t + 1]``.
    """

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    text_edges: np.ndarray

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary (without trailing spaces) and each word's index."""
        encoded = from_bytes(self.data, self.edges).dictionary_encode()
        return (
            pc.binary_slice(encoded.dictionary, 0, -1).cast(pa.string()),
            encoded.indices.to_numpy(),
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each ``length``-word shingle's start and exclusive stop word index, and per-text shingle offsets.

        A text with fewer than ``length`` words forms a single shingle, and a text without words has none.
        """
        word_counts = np.diff(self.text_edges)
        shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
        text_indices, positions = enumerate_groups(shingle_counts)
        start_words = self.text_edges[text_indices] + positions
        return (
            start_words,
            np.minimum(start_words + length, self.text_edges[text_indices + 1]),
            sizes_to_offsets(shingle_counts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, codes = self.encoded()
        distinct_words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[codes]

    def shingle_hashes(
        self, length: int, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Combine word :meth:`hashes` into a 64-bit hash per shingle, returned with per-text shingle offsets."""
        start_words, stop_words, offsets = self.shingles(length)
        hashes = np.zeros(len(start_words), np.uint64)
        for position, multiplier in enumerate(
            mix64(np.arange(1, length + 1, dtype=np.uint64)) | 1
        ):
            hashes += (
                word_hashes.take(start_words + position, mode="clip")
                * (start_words + position < stop_words)
                * multiplier
            )
        return hashes, offsets


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Map the bytes of ``texts`` through ``translation_table`` and split the result on spaces."""
    raw_data, offsets = get_utf8_buffers(texts)
    data = np.frombuffer(
        np.insert(raw_data, offsets[1:], SPACE).tobytes().translate(translation_table),
        np.uint8,
    )
    is_word_byte = data != SPACE
    follows_word_byte = np.roll(is_word_byte, 1)
    starts = np.flatnonzero(is_word_byte & ~follows_word_byte)
    text_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    word_data = data[is_word_byte | follows_word_byte]
    word_offsets = np.concatenate([[0], np.flatnonzero(word_data == SPACE) + 1])
    return Words(
        word_data,
        word_offsets,
        starts - offsets_to_group_ids(text_offsets),
        text_offsets,
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation and symbols with spaces, preserving character positions."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}\x00-\x7f]", " "
    )


def split_alphanumeric_words(normalized_texts: pa.Array) -> Words:
    """Split the output of :func:`normalize_texts` into runs of letters and digits."""
    return split_words(normalized_texts, _ALPHANUMERIC_TABLE)
