"""Isolate the few potentially duplicated deliveries so that the rest avoid a sort and a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import OVER
from scorebook.functions.sql import to_named_columns
from scorebook.session import materialize

# Bloom filter size in 64-bit words, which gives a hash table of about 30 MB.
SIEVE_WORDS = 2**19


def build_bloom_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the ``key`` values, including nulls, with at most :data:`SIEVE_WORDS` rows."""
    word_index, bitmask = _bloom_position_exprs(key)
    return rows.groupBy(*to_named_columns(_word=word_index)).agg(
        *to_named_columns(_bits=f"bit_or({bitmask})")
    )


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the Bloom filter and those whose key definitely is not.

    Rows with the same key stay together. A more saturated filter only adds false positives to the first DataFrame.
    """
    word_index, bitmask = _bloom_position_exprs(key)
    joined = rows.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left"
    )
    might_contain = f"(_bits & {bitmask}) <=> {bitmask}"
    return joined.filter(might_contain).drop(*bloom_filter.columns), joined.filter(
        f"NOT ({might_contain})"
    ).drop(*bloom_filter.columns)


def build_suspect_overs_filter(balls: DataFrame) -> DataFrame:
    """Build a Bloom filter of the overs with more rows than distinct ball numbers.

    These overs contain every duplicate delivery and every row with a null ball number.
    """
    has_excess_rows = "count(*) > coalesce(bit_count(bit_or(shiftleft(1L, ball))), 0)"
    return build_bloom_filter(
        balls.groupBy(*OVER)
        .agg(*to_named_columns(surplus=has_excess_rows))
        .filter("surplus"),
        OVER,
    )


def split_duplicate_candidates(balls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into possible duplicates and rows that are definitely unique."""
    return split_by_bloom_filter(
        balls, materialize(build_suspect_overs_filter(balls)), OVER
    )


def find_duplicate_candidates(rows: DataFrame, id_col: str) -> DataFrame:
    """Return a subset of ``rows`` that includes every row whose integer ``id_col`` is null or duplicated.

    IDs are aggregated into bitmaps, so only one row is shuffled per bucket of up to 64 consecutive IDs.
    """
    bucketed = rows.selectExpr("*", f"shiftright({id_col}, 6) AS _lot")
    has_excess_rows = (
        f"count(*) > coalesce(bit_count(bit_or(shiftleft(1L, int({id_col} & 63)))), 0)"
    )
    candidate_buckets = (
        bucketed.groupBy("_lot")
        .agg(*to_named_columns(surplus=has_excess_rows))
        .filter("surplus")
    )
    return split_by_bloom_filter(
        bucketed, build_bloom_filter(candidate_buckets, ["_lot"]), ["_lot"]
    )[0].drop("_lot")


def _bloom_position_exprs(key: Sequence[str]) -> tuple[str, str]:
    key_hash = f"xxhash64({', '.join(key)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )
    return f"pmod({key_hash}, {SIEVE_WORDS})", f"({bitmask})"
