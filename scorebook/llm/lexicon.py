"""Toxicity lexicon: the log-odds of each token in toxic versus clean documents.

Dirichlet priors shrink each word's estimate towards its stem's, and each stem's towards the corpus
rate, so unseen forms of a known insult are scored too. Significant terms are never truncated: a
lexicon whose measured size is small is broadcast to the tasks, and a larger one is joined to the texts.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.frames import broadcast_if_small
from scorebook.llm.key_filter import KeyFilter
from scorebook.llm.texts import (
    normalize_texts,
    map_texts,
    offsets_to_group_ids,
    split_alphanumeric_words,
    iter_slices,
    text_digest,
)
from scorebook.operators.joins import union_by_name
from scorebook.session import materialize

STEM_LENGTHS = range(3, 9)

# The seed of Spark's xxhash64.
_SPARK_HASH_SEED = 42
# Per-entry overhead in bytes, excluding the term itself.
_ENTRY_BYTES = 12

# Returns one struct per text in a batch, given a lexicon with all the entries those texts need.
Scan = Callable[[pa.Array, "Lexicon"], pa.StructArray]


@dataclass(frozen=True)
class Lexicon:
    """In-memory lexicon. ``words`` and ``stems`` are tables of ``term`` and ``log_odds``.

    An out-of-vocabulary word falls back to its longest matching stem, then to ``background``.
    """

    words: pa.Table
    stems: pa.Table
    background: float

    @classmethod
    def of(cls, entries: pa.Table, background: float) -> "Lexicon":
        """Build a lexicon from a table of ``term``, ``is_stem`` and ``log_odds``."""
        return cls(
            entries.filter(pc.invert(entries["is_stem"])),
            entries.filter(entries["is_stem"]),
            background,
        )

    def log_odds(self, vocabulary: pa.Array) -> np.ndarray:
        scores = np.full(len(vocabulary), self.background)
        word_lengths = pc.utf8_length(vocabulary).to_numpy()
        stem_lengths = sorted(pc.utf8_length(self.stems["term"]).unique().to_pylist())
        stem_lookups = [
            (
                self.stems,
                pc.utf8_slice_codeunits(vocabulary, 0, length),
                word_lengths > length,
            )
            for length in stem_lengths
        ]
        for table, terms, is_eligible in (
            *stem_lookups,
            (self.words, vocabulary, True),
        ):
            indices = (
                pc.index_in(terms, table["term"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            is_match = (indices >= 0) & is_eligible
            scores[is_match] = table["log_odds"].to_numpy()[indices[is_match]]
        return scores

    def apply(
        self, df: DataFrame, text_col: str, scan: Scan, fields: Mapping[str, str]
    ) -> DataFrame:
        """Add a column for each of the ``fields`` (name to type) returned by ``scan``, without a shuffle."""
        return _with_computed_columns(
            df, text_col, lambda texts: scan(texts, self), fields
        )


@dataclass(frozen=True)
class StoredLexicon:
    """A distributed :class:`Lexicon` of any size. ``entries`` has columns ``term``, ``is_stem`` and ``log_odds``."""

    entries: DataFrame
    background: float

    def apply(
        self, df: DataFrame, text_col: str, scan: Scan, fields: Mapping[str, str]
    ) -> DataFrame:
        """Like :meth:`Lexicon.apply`, but reads the texts twice and joins each to its matching entries."""
        background = self.background

        def scan_batch(texts: pa.Array, entries: pa.Array) -> pa.Array:
            return scan(
                texts,
                Lexicon.of(pa.Table.from_struct_array(entries.flatten()), background),
            )

        entries_df = materialize(self._entries_by_text(df, text_col))
        joined_df = df.join(
            entries_df, text_digest(df[text_col]) == entries_df["digest"], "left"
        )
        scanned_df = _with_computed_columns(
            joined_df, df[text_col], scan_batch, fields, entries_df["entries"]
        )
        return scanned_df.drop(entries_df["digest"], entries_df["entries"])

    def _entries_by_text(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return each distinct text's ``digest`` and matching ``entries``, bounded by its number of words and stems."""
        term_filter = KeyFilter.of(self.entries.select(F.xxhash64("term").alias("key")))

        def might_be_in_lexicon(terms: pa.Array) -> np.ndarray:
            hashes = (
                xxhash.xxh64_intdigest(term, _SPARK_HASH_SEED)
                for term in terms.cast(pa.binary()).to_pylist()
            )
            return term_filter.may_hold(np.fromiter(hashes, np.uint64, len(terms)))

        def find_candidate_words(texts: pa.Array) -> pa.Array:
            words = split_alphanumeric_words(normalize_texts(texts))
            vocabulary, codes = words.encoded()
            is_candidate = might_be_in_lexicon(vocabulary)
            for length in STEM_LENGTHS:
                stems = pc.utf8_slice_codeunits(
                    vocabulary, 0, length
                ).dictionary_encode()
                is_candidate |= might_be_in_lexicon(stems.dictionary)[
                    stems.indices.to_numpy()
                ]
            text_ids, candidate_codes = np.divmod(
                np.unique(
                    (offsets_to_group_ids(words.text_edges) << 32 | codes)[
                        is_candidate[codes]
                    ]
                ),
                1 << 32,
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(text_ids, np.arange(len(texts) + 1)),
                vocabulary.take(candidate_codes),
            )

        texts_df = df.select(
            text_digest(text_col).alias("digest"), F.col(text_col).alias("text")
        )
        candidates_df = texts_df.select(
            "digest",
            F.explode(map_texts("text", find_candidate_words, "array<string>")).alias(
                "term"
            ),
        )
        terms_df = candidates_df.selectExpr(
            "digest", f"explode(array_append({_word_stems('term')}, term)) AS term"
        ).distinct()
        entries_agg = F.collect_list(F.struct("term", "is_stem", "log_odds")).alias(
            "entries"
        )
        return terms_df.join(self.entries, "term").groupBy("digest").agg(entries_agg)


def fit_lexicon(
    examples: DataFrame, prior: float, min_log_odds: float, broadcast_bytes: int
) -> Lexicon | StoredLexicon:
    """Fit a lexicon on ``text`` and ``label``, keeping significantly toxic words and stems with at least ``min_log_odds``.

    All other tokens are pooled into the background score. A lexicon of up to ``broadcast_bytes`` is held in memory.
    """
    counts_df = _word_counts(examples)
    sum_exprs = ("1", "toxic", "clean", "toxic_tokens", "clean_tokens")
    num_terms, toxic_count, clean_count, toxic_tokens, clean_tokens = (
        counts_df.selectExpr(
            *(f"1 + ifnull(sum({expr}), 0)" for expr in sum_exprs)
        ).first()
    )
    base_rate = toxic_count / (toxic_count + clean_count)

    def with_posterior(df: DataFrame, prior_mean: str) -> DataFrame:
        """Add the posterior toxic ``share``, its ``log_odds``, and the log-likelihood ratio against the corpus."""
        llr_terms = [
            f"if({name} > 0, {name} * ln({name} / (toxic + clean) / {rate}D), 0)"
            for name, rate in (("toxic", base_rate), ("clean", 1 - base_rate))
        ]
        return df.selectExpr(
            "*",
            f"(toxic + {prior}D * {prior_mean}) / (toxic + clean + {prior}D) AS share",
            f"ln(share / (1 - share)) - {math.log(toxic_count / clean_count)}D AS log_odds",
            f"{' + '.join(llr_terms)} AS evidence",
        )

    # Multiple-testing correction: fewer than one in n terms exceeds a log-likelihood ratio of ln(n) by chance.
    is_significant = (
        f"evidence >= {math.log(num_terms)}D AND log_odds >= {min_log_odds}D"
    )
    word_stems_df = counts_df.selectExpr(
        "*", f"explode({_word_stems('term')}) AS stem"
    ).filter("stem IS NOT NULL")
    # Weight each distinct word equally within a stem, since stems are used to predict unseen words.
    stem_counts_df = word_stems_df.groupBy(F.col("stem").alias("term")).agg(
        *(
            F.expr(f"sum({name} / (toxic + clean)) AS {name}")
            for name in ("toxic", "clean")
        )
    )
    stems_df = materialize(
        with_posterior(stem_counts_df, f"{base_rate}D").filter(is_significant)
    )

    stem_matches_df = word_stems_df.join(
        broadcast_if_small(stems_df.selectExpr("term AS stem", "share AS stem_share")),
        "stem",
    )
    priors_df = stem_matches_df.groupBy("term").agg(
        F.expr("max_by(stem_share, length(stem)) AS stem_share")
    )
    words_df = with_posterior(
        counts_df.join(priors_df, "term", "left"), f"ifnull(stem_share, {base_rate}D)"
    )
    words_df = words_df.filter(
        f"stem_share IS NOT NULL OR {is_significant}"
    ).withColumn("is_stem", F.lit(False))
    lexicon_df = union_by_name([words_df, stems_df.withColumn("is_stem", F.lit(True))])
    lexicon_df = materialize(
        lexicon_df.select("term", "is_stem", "log_odds", "toxic_tokens", "clean_tokens")
    )

    sum_exprs = ("toxic_tokens", "clean_tokens", f"octet_length(term) + {_ENTRY_BYTES}")
    covered_toxic, covered_clean, size_bytes = lexicon_df.selectExpr(
        *(f"ifnull(sum({expr}), 0)" for expr in sum_exprs)
    ).first()
    # The scan requires a negative background score, even if the labels barely separate the classes.
    background = min(
        math.log(
            (1 - covered_toxic / toxic_tokens) / (1 - covered_clean / clean_tokens)
        ),
        -1e-3,
    )
    entries_df = lexicon_df.select("term", "is_stem", "log_odds")
    return (
        Lexicon.of(entries_df.toArrow(), background)
        if size_bytes <= broadcast_bytes
        else StoredLexicon(entries_df, background)
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute each ``term``'s document frequency (``toxic``, ``clean``) and token count per class."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    words = split_alphanumeric_words(normalize_texts(texts))
                    vocabulary, codes = words.encoded()
                    text_term_pairs = pc.unique(
                        pa.array(offsets_to_group_ids(words.text_edges) << 32 | codes)
                    ).to_numpy()
                    counts = {
                        "texts": np.bincount(text_term_pairs & 0xFFFFFFFF),
                        "tokens": np.bincount(codes),
                    }
                    yield pa.record_batch(
                        {
                            "term": vocabulary,
                            "label": np.full(len(vocabulary), label),
                            **counts,
                        }
                    )

    partial_counts_df = examples.mapInArrow(
        count_terms, "term string, label long, texts long, tokens long"
    )
    agg_exprs = (
        "sum(texts * label) AS toxic",
        "sum(texts * (1 - label)) AS clean",
        "sum(tokens * label) AS toxic_tokens",
        "sum(tokens * (1 - label)) AS clean_tokens",
    )
    return materialize(partial_counts_df.groupBy("term").agg(*map(F.expr, agg_exprs)))


def _word_stems(word_col: str) -> str:
    """Build a SQL array with the word's stem of each length, or null where the word is no longer than that."""
    stems = (
        f"if(length({word_col}) > {length}, left({word_col}, {length}), NULL)"
        for length in STEM_LENGTHS
    )
    return f"array({', '.join(stems)})"


def _with_computed_columns(
    df: DataFrame,
    text_col: Column | str,
    compute: Callable[..., pa.Array],
    fields: Mapping[str, str],
    *extra_cols: Column,
) -> DataFrame:
    result = map_texts(
        text_col,
        compute,
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items()),
        *extra_cols,
    )
    return df.withColumns({name: result[name] for name in fields})
