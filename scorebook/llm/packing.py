"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are feature-hashed into a vector, which is reduced to a short sketch by random
projection and then to the top principal components of the corpus. Documents are concatenated in the
Hilbert curve order of those points, and the token stream is split at every multiple of the sequence
length. Only keys and lengths are sorted; the tokens are computed once and shuffled at most once.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.fitting import sigmoid
from scorebook.llm.frames import broadcast_if_small, sum_over_batches
from scorebook.llm.texts import (
    sizes_to_offsets,
    from_bytes,
    iter_slices,
    enumerate_groups,
    bincount_by_group,
    get_utf8_buffers,
    sanitize_text,
)
from scorebook.llm.tokens import Encoder
from scorebook.operators.ordering import Series, accumulate_in_slices
from scorebook.session import materialize

SEQUENCE_TOKENS = 2048
BUCKET_BITS = 10
SKETCH_BYTES = 32
CURVE_DIMENSIONS = 6
CURVE_BITS = 10

_PIECE_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` and split them into pieces that fill every sequence but the last.

    A document is its token ids followed by ``end_id``, ``doc_tokens`` in total. Each piece holds
    ``length`` tokens beginning at ``start``, as little-endian 32-bit ``ids``, and is placed at ``offset``
    in sequence ``sequence_id``. Null text is treated as empty and so has one token. Ties on the curve
    key are broken by ``doc_id``, nulls last. Every row is packed, including duplicates, and other columns
    are ignored. Empty input produces no pieces. The tokenizer file is read on the driver and shipped
    with the tasks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    projection = np.random.default_rng(seed).normal(
        size=(1 << BUCKET_BITS, SKETCH_BYTES)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            row_offset = 0
            for ids in encoder.in_slices(batch["text"]):
                data, offsets = get_utf8_buffers(ids)
                offsets //= encoder.id_type.itemsize
                sketches = compute_sketches(
                    data.view(encoder.id_type), offsets, projection
                )
                doc_ids = batch["doc_id"].slice(row_offset, len(ids))
                token_counts = np.diff(offsets) + 1
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "sketch": sketches,
                        "doc_tokens": token_counts,
                        "ids": ids,
                    }
                )
                row_offset += len(ids)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for ids_slice in iter_slices(batch["ids"]):
                yield _split_into_pieces(
                    batch.slice(row_offset, len(ids_slice)), end_id, sequence_tokens
                )
                row_offset += len(ids_slice)

    doc_id_ddl = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    encoded_df = texts_df.mapInArrow(
        encode_batches, f"{doc_id_ddl}, sketch binary, doc_tokens long, ids binary"
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )
    sort_keys_df = encoded_df.select(
        curve_key(encoded_df).alias("curve_key"), "doc_id", "row", "doc_tokens"
    )
    running_total_spec = Series(
        [], ["curve_key", "doc_id", "row"], totals={"end": "doc_tokens"}
    )
    end_offsets_df = materialize(
        accumulate_in_slices(sort_keys_df, running_total_spec).select("row", "end")
    )
    piece_schema = ", ".join(
        [doc_id_ddl, *(f"{name} long" for name in _PIECE_NUMERIC_COLUMNS), "ids binary"]
    )
    return (
        encoded_df.drop("sketch")
        .join(broadcast_if_small(end_offsets_df), "row")
        .mapInArrow(split_batches, piece_schema)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate pieces into one row per sequence.

    Each row has the sequence's ``ids``, its unpadded length ``tokens``, and the ``doc_ids`` and ``offsets``
    of its pieces. A short sequence is padded to ``sequence_tokens`` unless its length is a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    pad_count_sql = f"if(bit_count(tokens) = 1, 0, int({sequence_tokens:d} - tokens))"
    padding_sql = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_count_sql}))"
    )
    return grouped_df.selectExpr(
        "sequence_id",
        f"concat(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)), {padding_sql}) AS ids",
        "tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def compute_sketches(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> pa.Array:
    """Return an int8 random-projection sketch of each document, whose token ``ids`` are delimited by ``offsets``."""
    buckets = (ids.astype(np.uint32) * 0x9E3779B1) >> (32 - BUCKET_BITS)
    # Square roots of relative frequencies give unit-norm vectors and keep the most frequent tokens from dominating.
    vectors = np.sqrt(
        bincount_by_group(buckets, offsets, 1 << BUCKET_BITS)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
    # Each coordinate is standard normal, so scaling by 32 fits four standard deviations in a signed byte.
    coordinates = np.clip(np.rint(32 * (vectors @ projection)), -127, 127).astype(
        np.int8
    )
    return from_bytes(coordinates.ravel(), np.arange(len(offsets)) * SKETCH_BYTES)


def curve_key(sketches_df: DataFrame) -> Column:
    """Return the Hilbert curve index of each row's ``sketch``, projected onto the principal components of all rows.

    The moments are sums of integers, so the resulting order does not depend on the partitioning.
    """

    def to_matrix(sketches: pa.Array) -> np.ndarray:
        return (
            get_utf8_buffers(sketches)[0]
            .view(np.int8)
            .reshape(-1, SKETCH_BYTES)
            .astype(float)
        )

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(batch)), to_matrix(batch["sketch"])])
        return augmented.T @ augmented

    moments = sum_over_batches(
        sketches_df.select("sketch"), compute_gram_matrix, (SKETCH_BYTES + 1,) * 2
    )
    moments /= max(moments[0, 0], 1)
    mean = moments[0, 1:]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    components = (
        eigenvectors[:, ::-1][:, :CURVE_DIMENSIONS] / max(eigenvalues[-1], 1) ** 0.5
    )

    def compute_keys(sketches: pa.Array) -> pa.Array:
        cells = sigmoid((to_matrix(sketches) - mean) @ components) * (
            (1 << CURVE_BITS) - 1
        )
        return pa.array(
            compute_hilbert_keys(np.rint(cells).astype(np.int64), CURVE_BITS)
        )

    return F.arrow_udf(compute_keys, "long")("sketch")


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Rotate the sub-cube to the standard orientation: reflect the first axis, or swap with it.
            is_upper_half = axis >> level & 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the key's Gray code.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _split_into_pieces(
    batch: pa.RecordBatch, end_id: int, sequence_tokens: int
) -> pa.RecordBatch:
    token_counts = batch["doc_tokens"].to_numpy()
    doc_ends = batch["end"].to_numpy()
    data, offsets = get_utf8_buffers(batch["ids"])
    # Infer the id width: ids were stored in the fewest bytes that the vocabulary allows.
    id_width = len(data) // (token_counts - 1).sum() if len(data) else 4
    ids = np.insert(
        data.view(f"<u{id_width}").astype("<u4"), offsets[1:] // id_width, end_id
    )

    doc_starts = doc_ends - token_counts
    doc_idx, piece_idx = enumerate_groups(
        (doc_ends - 1) // sequence_tokens - doc_starts // sequence_tokens + 1
    )
    sequence_ids = doc_starts[doc_idx] // sequence_tokens + piece_idx
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_tokens)
    piece_lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_tokens)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": piece_lengths,
            "doc_tokens": token_counts[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_tokens,
            "ids": from_bytes(ids, sizes_to_offsets(piece_lengths) * ids.itemsize),
        }
    )
