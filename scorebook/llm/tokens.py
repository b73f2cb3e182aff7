"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebook.llm.texts import (
    CASE_PRESERVING_TABLE,
    sizes_to_offsets,
    from_bytes,
    iter_slices,
    split_words,
    get_utf8_buffers,
)

# Small letters on which all Unicode versions and normal forms agree.
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_LOWERCASE_WORD_PATTERN = f"^[{_LOWERCASE_LETTERS}]+$"
_SIMPLE_WORD_PATTERN = f"^[A-ZÀ-ÖØ-Þ{_LOWERCASE_LETTERS}]+[.,]?$"
_PROBE_TEXT = f"The cat,  the\tDog.\r\n\nÉté  it's 12,5 J\u030c 中文 (x). {_LOWERCASE_LETTERS} {_LOWERCASE_LETTERS.upper()}. "


class Encoder:
    """Encodes texts without adding special tokens, as little-endian ids of :attr:`id_type`.

    A tokenizer that ignores case and white space gives a word the same ids wherever it stands. For
    such a one each distinct word of a batch is encoded only once, which is many times faster.
    """

    def __init__(self, definition: str):
        # A task has one core, and every further thread would keep a heap of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self.by_word = self.tokenizer.pre_tokenizer is not None
        if self.by_word:
            spelt = {
                letter: self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for letter in _LOWERCASE_LETTERS
            }
            self._spelling = str.maketrans(spelt)
            probe = pa.array([_PROBE_TEXT])
            self.by_word = self(probe) == self._in_full(probe)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _concat_binary_arrays(self.in_slices(texts))

    def in_slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of consecutive parts of ``texts``, so that those of a whole batch are never held at once."""
        return (
            _encode_by_word(texts, self._word_forms)
            if self.by_word
            else map(self._in_full, iter_slices(texts))
        )

    def _in_full(self, texts: pa.Array) -> pa.Array:
        def encode(part: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    part, add_special_tokens=False
                )
            ]

        return self._packed(texts, encode)

    def _word_forms(self, words: pa.Array) -> pa.Array:
        """``Cat,`` is encoded as ``cat`` and ``,``, so that the forms of a word share the work."""
        apart = pc.replace_substring(
            pc.replace_substring(pc.utf8_lower(words), ".", " ."), ",", " ,"
        )
        apart = pc.if_else(
            pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN), apart, words
        )
        return _concat_binary_arrays(_encode_by_word(apart, self._words))

    def _words(self, words: pa.Array) -> pa.Array:
        """Words of small letters need neither normalising nor splitting, and go straight to the model."""
        tokenize = self.tokenizer.model.tokenize

        def encode(part: list[str]) -> list[list[int]]:
            spelt = " ".join(part).translate(self._spelling).split(" ")
            return [[token.id for token in tokenize(word)] for word in spelt]

        bare = pc.match_substring_regex(words, _LOWERCASE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        both = pa.concat_arrays(
            [
                self._in_full(words.filter(~bare)),
                self._packed(words.filter(bare), encode),
            ]
        )
        return both.take(
            np.where(bare, np.count_nonzero(~bare) + np.cumsum(bare), np.cumsum(~bare))
            - 1
        )

    def _packed(
        self, texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
    ) -> pa.Array:
        parts = []
        for part in iter_slices(texts):
            encoded = encode(part.to_numpy(zero_copy_only=False).tolist())
            ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
            parts.append(
                from_bytes(
                    ids, sizes_to_offsets(list(map(len, encoded))) * ids.itemsize
                )
            )
        return _concat_binary_arrays(parts)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Slice by slice, the bytes that ``encode`` gives for the distinct words, joined as each text has the words."""
    vocabulary, coded = _dictionary_encode_words(texts)
    pa.default_memory_pool().release_unused()
    encoded = encode(vocabulary)
    pa.default_memory_pool().release_unused()
    for places, codes, text_edges in coded:
        data, edges = get_utf8_buffers(encoded.take(places[codes]))
        yield from_bytes(data, edges[text_edges])


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The distinct words, and per slice the places of its own among them, its words' codes and its texts' edges."""
    vocabularies, coded = [], []
    for part in iter_slices(texts):
        words = split_words(part, CASE_PRESERVING_TABLE)
        vocabulary, codes = words.encoded()
        vocabularies.append(vocabulary)
        coded.append(
            (codes.astype(np.min_scalar_type(len(vocabulary))), words.text_edges)
        )
    pa.default_memory_pool().release_unused()
    merged = (
        pa.chunked_array(vocabularies, pa.string()).dictionary_encode().combine_chunks()
    )
    places = np.split(
        merged.indices.to_numpy(), sizes_to_offsets(list(map(len, vocabularies)))[1:-1]
    )
    return merged.dictionary, [(own, *rest) for own, rest in zip(places, coded)]


def _concat_binary_arrays(parts: Iterable[pa.Array]) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.binary()), *parts])
