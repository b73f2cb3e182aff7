"""Per-language vocabularies stored as minimal finite-state transducers, and corpus term counts.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each language's
frequent terms are numbered in byte order and split into segments of bounded size, and one task
builds the transducer for each segment. Later stages identify a term only by its ordinal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.sql import to_named_columns
from scorebook.llm.texts import (
    SPACE,
    Words,
    offsets_to_group_ids,
    iter_slices,
    split_words,
    get_utf8_buffers,
)
from scorebook.llm.transducer import Transducer
from scorebook.operators.ordering import Series, accumulate_in_slices
from scorebook.operators.tiles import repartition_by_key
from scorebook.session import materialize

# Approximate limit on term bytes per segment. Small vocabularies use smaller segments to parallelise the build.
SEGMENT_BYTES = 2 << 20
MIN_SEGMENT_BYTES = 16 << 10
MAX_BROADCAST_BYTES = 64 << 20
BATCH_WORDS = 2_000_000

_TERM_TRANSLATION_TABLE = bytes(
    byte if chr(byte).isalpha() or byte > 0x7F else SPACE for byte in range(256)
).lower()
_COUNTS_SCHEMA = "lang string, source string, ordinal long, count long"


@dataclass(frozen=True)
class SegmentIndex:
    """Maps a word to its candidate segment in a language, using a transducer of the segments' first terms."""

    first_terms: Transducer
    first_ordinals: np.ndarray

    def segments_of(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the segment ID of the word at each offset in ``starts``."""
        ranks, is_known = self.first_terms.walk(data, starts)
        return np.maximum(ranks + is_known - 1, 0)


@dataclass(frozen=True)
class Vocabulary:
    """Two materialized tables: ``terms`` with ``lang`` and ``ordinal``, and ``segments`` with their transducers."""

    terms: DataFrame
    segments: DataFrame

    def sizes(self) -> DataFrame:
        """Return the vocabulary size as ``kept_terms`` for each ``lang`` with at least one term."""
        return self.segments.groupBy("lang").agg(
            *to_named_columns(kept_terms="sum(size)")
        )

    def count(
        self, documents: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Count the occurrences of each ``ordinal`` per ``lang`` and ``source``. Input columns must be non-null.

        If the transducers total at most ``broadcast_bytes``, they are sent to every task and terms
        are looked up map-side. Otherwise the words are shuffled to their segments.
        """
        transducer_bytes = self.segments.selectExpr(
            "coalesce(sum(length(transducer)), 0)"
        ).first()[0]
        count_fn = (
            self._count_in_place
            if transducer_bytes <= broadcast_bytes
            else self._count_at_segments
        )
        return (
            count_fn(documents)
            .groupBy("lang", "source", "ordinal")
            .agg(*to_named_columns(count="sum(count)"))
        )

    def _directories(self) -> dict[str, SegmentIndex]:
        """Build a segment index per language, with one entry per segment like Spark's range partition bounds."""
        bounds = sorted(
            self.segments.select("lang", "first_ordinal", "first_term").collect()
        )
        indexes = {}
        for lang, lang_bounds in groupby(bounds, lambda row: row.lang):
            _, ordinals, terms = zip(*lang_bounds)
            indexes[lang] = SegmentIndex(
                Transducer.of(f"{term} ".encode() for term in terms), np.int64(ordinals)
            )
        return indexes

    def _count_in_place(self, documents: DataFrame) -> DataFrame:
        indexes = self._directories()
        segment_rows = sorted(
            self.segments.select("lang", "first_ordinal", "transducer").collect()
        )
        transducers = {
            lang: Transducer.joined(
                [Transducer.from_bytes(segment.transducer) for segment in lang_segments]
            )
            for lang, lang_segments in groupby(
                segment_rows, lambda segment: segment.lang
            )
        }

        def look_up_ordinals(lang: str, words: Words) -> np.ndarray:
            (transducer, start_states), starts = transducers[lang], words.edges[:-1]
            segment_ids = indexes[lang].segments_of(words.data, starts)
            ranks, is_known = transducer.walk(
                words.data, starts, start_states[segment_ids]
            )
            return (indexes[lang].first_ordinals[segment_ids] + ranks)[is_known]

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group, texts in _group_texts_by_key(batches, "lang", "source"):
                if group["lang"] in indexes:
                    ordinals = [
                        look_up_ordinals(group["lang"], _split_terms(chunk))
                        for chunk in iter_slices(texts)
                    ]
                    unique_ordinals, counts = np.unique(
                        np.concatenate(ordinals), return_counts=True
                    )
                    yield _build_record_batch(
                        group, ordinal=unique_ordinals, count=counts
                    )

        return documents.select("lang", "source", "text").mapInArrow(
            count_terms, _COUNTS_SCHEMA
        )

    def _count_at_segments(self, documents: DataFrame) -> DataFrame:
        indexes = self._directories()

        def assign_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, texts in _group_texts_by_key(batches, "lang", "source"):
                for chunk in iter_slices(texts) if group["lang"] in indexes else ():
                    index, (terms, codes) = (
                        indexes[group["lang"]],
                        _split_terms(chunk).encoded(),
                    )
                    first_ordinals = index.first_ordinals[
                        index.segments_of(*_to_space_delimited(terms))
                    ]
                    yield _build_record_batch(
                        group,
                        first_ordinal=first_ordinals,
                        term=terms,
                        count=np.bincount(codes),
                    )

        def look_up_ordinals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Map words to ordinals. Each transducer row must immediately precede the words assigned to it."""
            for batch in batches:
                transducer_positions = np.flatnonzero(
                    batch["transducer"].is_valid()
                ).tolist()
                for start, stop in pairwise(
                    sorted({0, *transducer_positions, len(batch)})
                ):
                    if batch["transducer"][start].is_valid:
                        transducer = Transducer.from_bytes(
                            batch["transducer"][start].as_py()
                        )
                        start = start + 1
                    words = batch[start:stop]
                    ranks, is_known = transducer.walk(
                        *_to_space_delimited(words["term"])
                    )
                    with_ordinals = words.append_column(
                        "ordinal", pc.add(words["first_ordinal"], pa.array(ranks))
                    )
                    yield with_ordinals.select(
                        ["lang", "source", "ordinal", "count"]
                    ).filter(is_known)

        # Any number of rare words can map to one segment, so salt them into evenly sized buckets to avoid skew.
        segment_key = ["lang", "first_ordinal"]
        schema = (
            "lang string, source string, first_ordinal long, term string, count long"
        )
        words_df = documents.select("lang", "source", "text").mapInArrow(
            assign_segments, schema
        )
        words_df = materialize(
            words_df.groupBy(*segment_key, "source", "term").agg(
                *to_named_columns(count="sum(count)")
            )
        )
        salt_counts_df = materialize(
            words_df.groupBy(*segment_key).agg(
                *to_named_columns(lots=f"ceil(count(*) / {BATCH_WORDS})")
            )
        )
        salted_df = words_df.join(salt_counts_df, segment_key).withColumn(
            "lot", F.expr("pmod(xxhash64(source, term), lots)")
        )
        replicated_df = self.segments.join(salt_counts_df, segment_key).selectExpr(
            *segment_key, "transducer", "explode(sequence(0, lots - 1)) AS lot"
        )
        combined_df = (
            salted_df.drop("lots")
            .unionByName(replicated_df, allowMissingColumns=True)
            .repartition(*segment_key, "lot")
        )
        return combined_df.sortWithinPartitions(
            *segment_key, "lot", F.isnull("transducer")
        ).mapInArrow(look_up_ordinals, _COUNTS_SCHEMA)


def build_vocabulary(
    documents: DataFrame, min_documents: int, segment_bytes: int = SEGMENT_BYTES
) -> Vocabulary:
    """Build a vocabulary of the terms that occur in at least ``min_documents`` documents of a language.

    The ``lang`` and ``text`` columns must be non-null.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, texts in _group_texts_by_key(batches, "lang"):
            chunk_counts = pa.concat_tables(
                _document_frequencies(_split_terms(chunk))
                for chunk in iter_slices(texts)
            )
            totals = chunk_counts.group_by("term", use_threads=False).aggregate(
                [("documents", "sum")]
            )
            for batch in totals.to_batches():
                yield _build_record_batch(
                    group, term=batch["term"], documents=batch["documents_sum"]
                )

    def build_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("ordinal")
        transducer = Transducer.of(
            term + b" " for term in segment["term"].cast(pa.binary()).to_pylist()
        )
        first_row = segment[:1]
        index_columns = {
            "lang": first_row["lang"],
            "first_ordinal": first_row["ordinal"],
            "first_term": first_row["term"],
        }
        return pa.table(
            {
                **index_columns,
                "size": [len(segment)],
                "transducer": [transducer.to_bytes()],
            }
        )

    partial_counts_df = documents.select("lang", "text").mapInArrow(
        count_document_frequencies, "lang string, term string, documents long"
    )
    frequent_df = (
        partial_counts_df.groupBy("lang", "term")
        .agg(*to_named_columns(documents="sum(documents)"))
        .filter(f"documents >= {min_documents:d}")
    )
    frequent_df = materialize(frequent_df)
    size_expr = "octet_length(term) + 1L"
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bytes_per_partition = frequent_df.selectExpr(
        f"coalesce(sum({size_expr}), 0) DIV {num_partitions}"
    ).first()[0]
    segment_expr = f"bytes_so_far DIV {min(max(bytes_per_partition, MIN_SEGMENT_BYTES), segment_bytes):d} AS segment"
    numbered_df = accumulate_in_slices(
        frequent_df,
        Series(
            ["lang"], ["term"], position="place", totals={"bytes_so_far": size_expr}
        ),
    )
    terms_df = materialize(
        numbered_df.selectExpr("lang", "term", "place - 1 AS ordinal", segment_expr)
    )
    schema = "lang string, first_ordinal long, first_term string, size long, transducer binary"
    segments_df = (
        repartition_by_key(terms_df, ["lang", "segment"])
        .groupBy("lang", "segment")
        .applyInArrow(build_segment, schema)
    )
    return Vocabulary(terms_df.drop("segment"), materialize(segments_df))


def _split_terms(texts: pa.Array) -> Words:
    return split_words(texts, _TERM_TRANSLATION_TABLE)


def _document_frequencies(words: Words) -> pa.Table:
    terms, codes = words.encoded()
    doc_term_pairs = np.sort(offsets_to_group_ids(words.text_edges) << 32 | codes)
    unique_pairs = doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) != 0]
    return pa.table(
        {
            "term": terms,
            "documents": np.bincount(unique_pairs & 0xFFFFFFFF, minlength=len(terms)),
        }
    )


def _to_space_delimited(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of ``terms`` with a space after each term, and each term's start offset."""
    data, offsets = get_utf8_buffers(terms)
    return np.insert(data, offsets[1:], SPACE), offsets[:-1] + np.arange(len(terms))


def _group_texts_by_key(
    batches: Iterator[pa.RecordBatch], *key: str
) -> Iterator[tuple[dict[str, str], pa.Array]]:
    """Group each batch by the ``key`` columns and yield each group's key values and texts."""
    for batch in batches:
        indexed_keys = pa.table(
            {**{name: batch[name] for name in key}, "place": np.arange(len(batch))}
        )
        for group in (
            indexed_keys.group_by(list(key), use_threads=False)
            .aggregate([("place", "list")])
            .to_pylist()
        ):
            texts = batch["text"].take(group.pop("place_list"))
            yield group, texts


def _build_record_batch(
    group: dict[str, str], **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {
            **{name: pa.repeat(value, num_rows) for name, value in group.items()},
            **columns,
        }
    )
