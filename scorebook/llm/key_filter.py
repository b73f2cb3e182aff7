"""A Bloom filter over any number of 64-bit keys, small enough to send to every task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB, which gives a false positive rate of about 1% at 20 million keys.
MAX_FILTER_WORDS = 1 << 22

_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter. A key's low bits select a 64-bit word, and its high bits select three bits in it."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_words: int = MAX_FILTER_WORDS) -> "KeyFilter":
        """Build a filter from the ``key`` column. Spark aggregates the bits, so only the final words are collected."""
        words = np.zeros(min(1 << keys.count().bit_length(), max_words), np.int64)
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_word = keys.groupBy(F.expr(f"int(key & {len(words) - 1})").alias("word"))
        nonzero_words = by_word.agg(F.expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[keys & (len(self.words) - 1)]
        return np.all(
            [words >> (keys >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
        )

    def passes(self, key: Column) -> Column:
        """Apply :meth:`may_hold` to a key column, which must not contain nulls."""

        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy().view(np.uint64)))

        return F.arrow_udf(might_contain, "boolean")(key)
