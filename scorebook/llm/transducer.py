"""Minimal acyclic finite-state transducers (FSTs) that map terms to their lexicographic ordinals.

A transducer is built in one pass over sorted terms, as in Daciuk, Mihov, Watson and Watson,
"Incremental construction of minimal acyclic finite-state automata" (2000). Every term ends with a
space, which sorts before all its other bytes. An arc's output is the number of terms reachable
through its state's arcs with smaller labels, so the outputs along a term's path sum to its ordinal.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import Self

import numpy as np

from scorebook.llm.texts import sizes_to_offsets, offsets_to_group_ids

# The accepting state: every term ends here, and it is the only state without outgoing arcs.
FINAL = 0
# Number of 64-bit words in each state's bitmap of outgoing arc labels.
MASK_WORDS = 4

_BYTE_BIT_MASKS = np.uint64(1) << np.arange(256, dtype=np.uint64) % 64


@dataclass(frozen=True)
class Transducer:
    """A transducer stored in flat arrays. The last state is the start state.

    ``masks`` holds each state's bitmap of arc labels, and ``firsts`` the index of the first arc of
    each mask word. ``targets`` and ``outputs`` describe the arcs. Each state's arcs are followed by a
    sentinel arc that matches no byte and outputs the total number of terms reachable from the state.
    """

    masks: np.ndarray
    firsts: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> Self:
        """Build a transducer from distinct, space-terminated ``terms`` in ascending order."""
        states = _build_minimal_states(terms)
        term_counts, targets, outputs = [], [], []
        for arcs in states:
            cumulative_count = 0
            for target in arcs[1::2]:
                targets.append(target)
                outputs.append(cumulative_count)
                cumulative_count += term_counts[target]
            targets.append(FINAL)
            outputs.append(cumulative_count)
            term_counts.append(cumulative_count if arcs else 1)

        labels = np.array([label for arcs in states for label in arcs[::2]], np.intp)
        mask_indices = (
            offsets_to_group_ids(sizes_to_offsets([len(arcs) // 2 for arcs in states]))
            * MASK_WORDS
            + labels // 64
        )
        masks = np.zeros(len(states) * MASK_WORDS, np.uint64)
        np.bitwise_or.at(masks, mask_indices, _BYTE_BIT_MASKS[labels])
        first_arcs = (
            sizes_to_offsets(np.bitwise_count(masks))[:-1]
            + np.arange(len(masks)) // MASK_WORDS
        )
        return cls(masks, *map(np.int32, (first_arcs, targets, outputs)))

    @classmethod
    def joined(cls, transducers: Sequence[Self]) -> tuple[Self, np.ndarray]:
        """Pack several transducers into one set of arrays, returning the result and the start state of each."""
        state_offsets = sizes_to_offsets([fst.states for fst in transducers])
        arc_offsets = sizes_to_offsets([len(fst.targets) for fst in transducers])
        shifted_arrays = [
            (
                fst.masks,
                fst.firsts + arc_offset,
                np.where(fst.targets == FINAL, FINAL, fst.targets + state_offset),
                fst.outputs,
            )
            for fst, state_offset, arc_offset in zip(
                transducers, state_offsets.tolist(), arc_offsets.tolist()
            )
        ]
        return cls(*map(np.concatenate, zip(*shifted_arrays))), state_offsets[1:] - 1

    @property
    def states(self) -> int:
        return len(self.masks) // MASK_WORDS

    def walk(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        start_states: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the words at offsets ``starts`` in ``data``, returning each one's rank and whether it is a term.

        The rank is the number of terms that sort before the word. All words advance in lockstep, one
        byte at a time, and stop at their trailing space or at the first byte without a matching arc.
        A :meth:`joined` transducer requires ``start_states``.
        """
        ranks = np.zeros(len(starts), np.int32)
        is_term = np.zeros(len(starts), bool)
        word_index = np.arange(len(starts))
        position = starts
        rank = np.zeros(len(starts), np.int32)
        state = (
            np.full(len(starts), self.states - 1)
            if start_states is None
            else start_states
        )
        while len(word_index):
            byte = data.take(position)
            mask_index = state * MASK_WORDS + (byte >> 6)
            bit = _BYTE_BIT_MASKS.take(byte)
            mask = self.masks.take(mask_index)
            arc = self.firsts.take(mask_index) + np.bitwise_count(mask & (bit - 1))
            state = self.targets.take(arc)
            has_arc = (mask & bit) != 0
            rank += self.outputs.take(arc)
            is_active = has_arc & (state != FINAL)
            if not is_active.all():
                finished = np.flatnonzero(~is_active)
                remaining = np.flatnonzero(is_active)
                ranks[word_index[finished]], is_term[word_index[finished]] = (
                    rank[finished],
                    has_arc[finished],
                )
                word_index = word_index[remaining]
                position = position[remaining]
                state = state[remaining]
                rank = rank[remaining]
            position = position + 1
        return ranks, is_term

    def to_bytes(self) -> bytes:
        parts = (
            np.int64(self.states),
            self.masks,
            self.firsts,
            self.targets,
            self.outputs,
        )
        return b"".join(part.tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        num_masks = int(np.frombuffer(serialized, np.int64, 1)[0]) * MASK_WORDS
        arc_data = np.frombuffer(serialized, np.int32, offset=8 + 8 * num_masks)
        return cls(
            np.frombuffer(serialized, np.uint64, num_masks, offset=8),
            arc_data[:num_masks],
            *np.split(arc_data[num_masks:], 2)
        )


def _build_minimal_states(terms: Iterable[bytes]) -> list[tuple[int, ...]]:
    """Return the states as ``(label, target, label, target, ...)`` tuples in reverse topological order.

    Only the path of the most recent term is still mutable. Once the next term diverges from it, the
    rest of that path can gain no more arcs, so each of its states is replaced by an equivalent
    registered state if one exists.
    """
    register = {(): FINAL}
    path, previous_term = [[]], b""

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state = register.setdefault(tuple(path.pop()), len(register))
            path[-1] += previous_term[len(path) - 1], state

    for term in terms:
        if term <= previous_term:
            raise ValueError("the terms are not distinct and in ascending order")
        prefix_length = len(commonprefix([previous_term, term]))
        freeze_suffix(prefix_length)
        path += ([] for _ in term[prefix_length:])
        previous_term = term
    freeze_suffix(0)
    return [*register, tuple(path[0])]
