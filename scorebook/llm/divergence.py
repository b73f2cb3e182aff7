"""Divergence between the term distributions of corpus sources, and each source's most distinctive terms.

Within a language, each source gets a smoothed relative frequency (share) for every vocabulary term, as
a fixed-point integer scaled by 1e9. A term contributes ``floor((p - q)^2 / (p + q))``, and the sum over
the vocabulary is the triangular discrimination between two sources. All arithmetic is exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns
from scorebook.llm.texts import sanitize_text
from scorebook.llm.vocabulary import (
    MAX_BROADCAST_BYTES,
    SEGMENT_BYTES,
    Vocabulary,
    build_vocabulary,
)
from scorebook.operators.joins import look_up
from scorebook.operators.ordering import top_n_per_group
from scorebook.session import materialize

FIXED_POINT_SCALE = 1_000_000_000
# Additive smoothing: a pseudocount added to every vocabulary term so that no share is zero.
SMOOTHING = 2

_GROUP_KEY = ["lang", "source"]


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source audit.

    ``min_documents`` is the minimum document frequency for a term to enter a language's vocabulary, and
    ``top_terms`` is the number of terms reported per source. The other settings bound per-task memory
    and never change the result. Sources are compared in tiles of about ``tile_sources`` per side, over
    blocks of ``tile_terms`` consecutive term ordinals.
    """

    min_documents: int = 10
    top_terms: int = 10
    segment_bytes: int = SEGMENT_BYTES
    broadcast_bytes: int = MAX_BROADCAST_BYTES
    tile_sources: int = 64
    tile_terms: int = 8192


def audit_sources(
    documents: DataFrame, config: AuditConfig = AuditConfig()
) -> DataFrame:
    """Return two ranked lists of ``item`` and ``value`` for each ``lang`` and ``source`` in ``documents``.

    ``part`` is ``pair`` for the distances to the other sources in the language, and ``term`` for the
    terms most overrepresented relative to the whole language. ``rank`` starts at 1 and orders by
    descending value, with ties broken by the byte order of ``item``.

    Texts are never truncated. A null ``text``, ``lang`` or ``source`` is treated as an empty string, and
    duplicate rows are each counted. A source without terms has a uniform distribution, and all distances
    are 0 in a language with an empty vocabulary. Other columns are ignored. An empty input returns no rows.
    """
    documents = documents.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEY, "text"))
    )
    vocabulary = build_vocabulary(documents, config.min_documents, config.segment_bytes)
    counts = materialize(vocabulary.count(documents, config.broadcast_bytes))

    padded_counts = counts.select(*_GROUP_KEY, "count").union(
        documents.select(*_GROUP_KEY, F.lit(0))
    )
    totals = padded_counts.groupBy(*_GROUP_KEY).agg(
        *to_named_columns(occurrences="sum(count)")
    )
    source_stats = materialize(
        look_up(totals, vocabulary.sizes(), "lang").fillna(0, "kept_terms")
    )
    shares = look_up(counts, source_stats, _GROUP_KEY, "inner").selectExpr(
        *counts.columns, f"{_term_share('count')} AS p"
    )

    def format_part(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            *_GROUP_KEY, F.lit(name).alias("part"), "item", "value", "rank"
        )

    pairs = format_part("pair", _compute_source_distances(source_stats, shares, config))
    return pairs.union(
        format_part(
            "term", _rank_distinctive_terms(source_stats, shares, vocabulary, config)
        )
    )


def _term_share(count_expr: str) -> str:
    """Build the SQL expression for a term's smoothed share. Uses decimals only if the product would overflow 64 bits."""
    smoothed = f"({count_expr} + {SMOOTHING})"
    total = f"nullif(occurrences + {SMOOTHING} * kept_terms, 0)"
    bigint_expr, decimal_expr = (
        f"CAST({smoothed} AS {sql_type}) * {FIXED_POINT_SCALE} DIV {total}"
        for sql_type in ("BIGINT", "DECIMAL(19, 0)")
    )
    return f"1 + if({smoothed} <= {(2**63 - 1) // FIXED_POINT_SCALE}, {bigint_expr}, {decimal_expr})"


def _rank_distinctive_terms(
    source_stats: DataFrame,
    shares: DataFrame,
    vocabulary: Vocabulary,
    config: AuditConfig,
) -> DataFrame:
    """Rank each source's overrepresented terms. Ordinals preserve term order, so only the top N are decoded to text."""
    lang_stats = source_stats.groupBy("lang", "kept_terms").agg(
        *to_named_columns(occurrences="sum(occurrences)")
    )
    baseline = shares.groupBy("lang", "ordinal").agg(
        *to_named_columns(count="sum(count)")
    )
    baseline = look_up(baseline, lang_stats, "lang", "inner").selectExpr(
        "lang", "ordinal", f"{_term_share('count')} AS q"
    )
    overrepresented = look_up(shares, baseline, ["lang", "ordinal"], "inner").filter(
        "p > q"
    )
    scored = overrepresented.selectExpr(
        *_GROUP_KEY, "ordinal", "(p - q) * (p - q) DIV (p + q) AS value"
    )
    top_terms = top_n_per_group(
        scored, _GROUP_KEY, ["value DESC", "ordinal"], config.top_terms
    )
    return top_terms.join(
        vocabulary.terms.withColumnRenamed("term", "item"), ["lang", "ordinal"]
    )


def _compute_source_distances(
    source_stats: DataFrame, shares: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute pairwise source distances, comparing each pair of tiles as dense matrices once per vocabulary block."""

    def compute_partial_distances(
        source_table: pa.Table, share_table: pa.Table
    ) -> pa.Table:
        sources = source_table["source"].combine_chunks()
        ordinals, col_indices = np.unique(
            share_table["ordinal"].to_numpy(), return_inverse=True
        )
        # The last column represents all terms in the block that occur in none of these sources.
        weights = np.append(
            np.ones(len(ordinals), np.int64),
            source_table["width"][0].as_py() - len(ordinals),
        )
        matrix = np.repeat(source_table["p"].to_numpy()[:, None], len(weights), axis=1)
        matrix[pc.index_in(share_table["source"], sources).to_numpy(), col_indices] = (
            share_table["p"].to_numpy()
        )
        tile, low_tile, high_tile = (
            source_table[name].to_numpy() for name in ("tile", "low_tile", "high_tile")
        )
        left, right = np.nonzero(np.outer(tile == low_tile, tile == high_tile))
        is_unique_pair = (tile[left] < tile[right]) | (left < right)
        left, right = left[is_unique_pair], right[is_unique_pair]
        values = [
            ((matrix[a] - matrix[b]) ** 2 // (matrix[a] + matrix[b])) @ weights
            for a, b in zip(left, right)
        ]
        pairs = {
            "lang": source_table["lang"].take(left),
            "one": sources.take(left),
            "other": sources.take(right),
        }
        return pa.table({**pairs, "value": np.array(values, np.int64)})

    tile_counts = materialize(
        source_stats.groupBy("lang").agg(
            *to_named_columns(tiles=f"ceil(count(*) / {config.tile_sources:d})")
        )
    )

    def group_by_tile_pair(df: DataFrame, *columns: str):
        replicated = look_up(df, tile_counts, "lang", "inner").selectExpr(
            *_GROUP_KEY,
            *columns,
            "pmod(xxhash64(source), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS met",
        )
        paired = replicated.selectExpr(
            "*", "least(tile, met) AS low_tile", "greatest(tile, met) AS high_tile"
        ).drop("met")
        return paired.groupBy("lang", "low_tile", "high_tile", "stretch")

    blocks_expr = f"explode(sequence(0L, greatest(kept_terms - 1, 0) DIV {config.tile_terms:d})) AS stretch"
    width_expr = f"least(kept_terms - stretch * {config.tile_terms:d}, {config.tile_terms:d}) AS width"
    grouped_sources = group_by_tile_pair(
        source_stats.selectExpr("*", blocks_expr),
        "stretch",
        width_expr,
        f"coalesce({_term_share('0')}, 1) AS p",
    )
    grouped_shares = group_by_tile_pair(
        shares, f"ordinal DIV {config.tile_terms:d} AS stretch", "ordinal", "p"
    )
    partial_distances = grouped_sources.cogroup(grouped_shares).applyInArrow(
        compute_partial_distances, "lang string, one string, other string, value long"
    )

    distances = partial_distances.groupBy("lang", "one", "other").agg(
        *to_named_columns(value="sum(value)")
    )
    symmetric = distances.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )
    return symmetric.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank",
    )
