"""Token counting and token offset lookup using content-defined chunking.

A token is a run of ASCII letters or any other single character. A rolling hash picks chunk boundaries
from the content, so a repeated passage produces the same chunks wherever it appears. Each chunk's
summary is computed once and cached. Summaries are aggregated into per-text counts, and locating a
token only requires rescanning the chunk that contains it.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from scorebook.llm.texts import SLICE_BYTES, sizes_to_offsets, mix64, get_utf8_buffers

# The 16-bit rolling hash covers the last 16 bytes. One hash value in 256 marks a chunk boundary.
HASH_WINDOW = 16
BOUNDARY_HASH_THRESHOLD = 1 << 8
MIN_CHUNK_BYTES = 32
MAX_CHUNK_BYTES = 4096
CACHE_CAPACITY_BYTES = 32 << 20
# Approximate Python memory overhead per cache entry, excluding the chunk's own bytes.
ENTRY_OVERHEAD_BYTES = 128

_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(np.uint16)
_OTHER, _LETTER, _CONTINUATION = range(3)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if bytes([byte]).isalpha()
        else _CONTINUATION if byte & 0xC0 == 0x80 else _OTHER
    )
    for byte in range(256)
)
# Four 16-bit fields, packed into a single 64-bit integer in the cache.
_SUMMARY_DTYPE = np.dtype(
    [
        (name, np.int16)
        for name in ("tokens", "chars", "starts_with_letter", "ends_with_letter")
    ]
)


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each chunk, followed by the final end offset. No chunk spans two texts."""
    boundaries = [np.empty(0, np.int64)]
    for start in range(0, len(data), SLICE_BYTES):
        overlap = min(start, HASH_WINDOW)
        hashes = _GEAR_TABLE.take(data[start - overlap : start + SLICE_BYTES])
        # Each pass doubles the window by adding the hash of the preceding bytes, shifted by their distance.
        for shift in 1 << np.arange(HASH_WINDOW.bit_length() - 1):
            hashes[shift:] += hashes[:-shift] << np.uint16(shift)
        boundaries.append(
            np.flatnonzero(hashes[overlap:] < BOUNDARY_HASH_THRESHOLD) + start + 1
        )
    boundaries = np.concatenate(boundaries)
    offsets = np.union1d(
        boundaries[np.diff(boundaries, prepend=0) >= MIN_CHUNK_BYTES], text_offsets
    )
    oversized = np.flatnonzero(np.diff(offsets) > MAX_CHUNK_BYTES)
    return np.unique(
        np.concatenate(
            [
                offsets,
                *(np.arange(*offsets[i : i + 2], MAX_CHUNK_BYTES) for i in oversized),
            ]
        )
    )


@dataclass(frozen=True)
class ChunkedTexts:
    """A batch of chunked texts. Text ``t`` consists of ``chunks[text_edges[t] : text_edges[t + 1]]``.

    ``tokens_before`` and ``chars_before`` are prefix sums over all chunks. ``joined`` flags chunks
    whose leading letters continue a token from the previous chunk.
    """

    chunks: list[bytes]
    text_edges: np.ndarray
    joined: np.ndarray
    tokens_before: np.ndarray
    chars_before: np.ndarray

    def token_counts(self) -> np.ndarray:
        return np.diff(self.tokens_before[self.text_edges])

    def chars_in_first(self, tokens: np.ndarray) -> np.ndarray:
        """Return the number of characters in the first ``tokens[t]`` tokens of each text ``t``."""
        first_chunks = self.text_edges[:-1]
        in_bounds = tokens < self.token_counts()
        ends = self.chars_before[self.text_edges[1:]]
        next_tokens = (self.tokens_before[first_chunks] + tokens)[in_bounds]
        chunk_indices = np.searchsorted(self.tokens_before, next_tokens, "right") - 1

        kinds, offsets = _classify_bytes(
            [self.chunks[i] for i in chunk_indices.tolist()]
        )
        token_starts = np.flatnonzero(_token_start_mask(kinds, offsets))
        char_starts = np.flatnonzero(kinds != _CONTINUATION)
        tokens_to_skip = (
            next_tokens - self.tokens_before[chunk_indices] + self.joined[chunk_indices]
        )
        split_offsets = token_starts[
            np.searchsorted(token_starts, offsets[:-1]) + tokens_to_skip
        ]
        chars_in_chunk = np.searchsorted(char_starts, split_offsets) - np.searchsorted(
            char_starts, offsets[:-1]
        )
        ends[in_bounds] = self.chars_before[chunk_indices] + chars_in_chunk
        return ends - self.chars_before[first_chunks]


class ChunkCache:
    """A per-task cache of chunk summaries, limited to ``capacity`` bytes with FIFO eviction.

    Entries are keyed by the chunk's full bytes, so a hash collision costs time but never changes
    a count.
    """

    def __init__(self, capacity: int = CACHE_CAPACITY_BYTES):
        self.capacity = capacity
        self.used = 0
        self.hits = 0
        self.misses = 0
        self._summaries: dict[bytes, int] = {}

    def chunk(self, texts: pa.Array) -> ChunkedTexts:
        """Split ``texts`` into chunks and aggregate their summaries."""
        data, text_offsets = get_utf8_buffers(texts)
        offsets = find_chunk_offsets(data, text_offsets)
        content = data.tobytes()
        chunks = [
            content[start:stop]
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        summaries = self._look_up(chunks)
        text_edges = np.searchsorted(offsets, text_offsets)
        joined = summaries["starts_with_letter"] & np.roll(
            summaries["ends_with_letter"], 1
        )
        joined[text_edges[text_edges < len(chunks)]] = 0
        prefix_sums = sizes_to_offsets(summaries["tokens"] - joined), sizes_to_offsets(
            summaries["chars"]
        )
        return ChunkedTexts(chunks, text_edges, joined, *prefix_sums)

    def _look_up(self, chunks: list[bytes]) -> np.ndarray:
        uncached = [
            chunk for chunk in dict.fromkeys(chunks) if chunk not in self._summaries
        ]
        self._summaries.update(
            zip(uncached, _summarise_chunks(uncached).view(np.int64).tolist())
        )
        self.hits, self.misses = self.hits + len(chunks) - len(
            uncached
        ), self.misses + len(uncached)
        packed_summaries = np.fromiter(
            map(self._summaries.__getitem__, chunks), np.int64, len(chunks)
        )

        self.used += _estimate_cache_bytes(uncached)
        while self.used > self.capacity:
            evicted = list(islice(self._summaries, len(self._summaries) // 2 + 1))
            self._summaries = dict(islice(self._summaries.items(), len(evicted), None))
            self.used -= _estimate_cache_bytes(evicted)
        return packed_summaries.view(_SUMMARY_DTYPE)


def _estimate_cache_bytes(chunks: list[bytes]) -> int:
    return sum(map(len, chunks)) + ENTRY_OVERHEAD_BYTES * len(chunks)


def _summarise_chunks(chunks: list[bytes]) -> np.ndarray:
    """Summarise each chunk independently. A character is counted in the chunk containing its first byte."""
    kinds, offsets = _classify_bytes(chunks)
    summaries = np.zeros(len(chunks), _SUMMARY_DTYPE)
    if chunks:
        summaries["tokens"] = np.add.reduceat(
            _token_start_mask(kinds, offsets), offsets[:-1], dtype=np.int16
        )
        summaries["chars"] = np.add.reduceat(
            kinds != _CONTINUATION, offsets[:-1], dtype=np.int16
        )
        summaries["starts_with_letter"] = kinds[offsets[:-1]] == _LETTER
        summaries["ends_with_letter"] = kinds[offsets[1:] - 1] == _LETTER
    return summaries


def _classify_bytes(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(
        b"".join(chunks).translate(_BYTE_CLASSES), np.uint8
    ), sizes_to_offsets(list(map(len, chunks)))


def _token_start_mask(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_letter = kinds == _LETTER
    follows_letter = np.roll(is_letter, 1)
    follows_letter[offsets[:-1]] = False
    return (kinds != _CONTINUATION) & ~(is_letter & follows_letter)
