"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time.

Each block of 64 fingerprints is transposed into 64 bit planes: plane ``b`` is a word containing bit ``b``
of every fingerprint, one per lane. Distances from a probe to all lanes are accumulated in vertical
counters, where word ``d`` holds bit ``d`` of every lane's count.
"""

import numpy as np

from scorebook.llm.texts import enumerate_groups

LANES = 64
# Number of planes between early-exit checks, which prune blocks where every lane already exceeds the radius.
PLANES_PER_CHECK = 8

_LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(LANES + 1)], np.uint64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into words indexed by [plane, block], zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).astype("<u8")
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < ends[i]`` whose fingerprints are within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    probe_idx, block_offset = enumerate_groups(
        np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    )
    block_idx = starts[probe_idx] // LANES + block_offset
    start_lane, end_lane = (
        np.clip(bound[probe_idx] - block_idx * LANES, 0, LANES)
        for bound in (starts, ends)
    )
    match_mask = _LOWER_LANE_MASKS[end_lane] & ~_LOWER_LANE_MASKS[start_lane]

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = (1 << counter_width) - 1 - radius
    counters = [
        np.full(len(probe_idx), _LOWER_LANE_MASKS[LANES * (bias >> digit & 1)])
        for digit in range(counter_width)
    ]
    for first_plane in range(0, 64, PLANES_PER_CHECK):
        probe_bits = fingerprints[probe_idx]
        for plane in range(first_plane, first_plane + PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[bit][block_idx] ^ -(probe_bits >> bit & 1)
                for bit in (plane, plane + 1)
            )
            counters[0], carry = _carry_save_add(counters[0], diff_a, diff_b)
            for digit in range(1, counter_width):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            match_mask &= ~carry
        active_idx = np.flatnonzero(match_mask)
        probe_idx, block_idx, match_mask, *counters = (
            array[active_idx] for array in (probe_idx, block_idx, match_mask, *counters)
        )

    row, lane = np.nonzero(
        np.unpackbits(
            match_mask.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
    )
    return probe_idx[row], block_idx[row] * LANES + lane


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
