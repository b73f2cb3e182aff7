"""Test lossless sequence packing, the fast encoder against the tokenizer, and Hilbert curve properties."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebook.llm import packing, queries
from scorebook.llm.tokens import Encoder
from tests.building import read_table, collect_sorted_rows
from tests.llm.prose import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, make_documents_df


@pytest.fixture(scope="module")
def vocabulary():
    return packing.resolve_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary.read_text(encoding="utf-8"))


def unpack_sequences(pieces, sequence_tokens: int) -> dict[int, list[int]]:
    """Return the token IDs of each document, asserting that the pieces fill their sequences without gaps."""
    ids_by_doc, position = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_tokens)
        assert 0 < piece.length == len(piece.ids) // 4 <= sequence_tokens - piece.offset
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        position += piece.length
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    return ids_by_doc


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = packing.compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("aSsJÉßÿ×.,' \n\xa0\u030c1Σ")
        | st.text(st.characters(max_codepoint=255))
        | st.text()
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encoder.by_word
    encoded = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder(pa.array(texts, pa.string())).tolist()
    ]
    assert encoded == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once(spark, configure, name):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    generator = TextGenerator(1)
    tokenizer_path = packing.resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generator.prose(9)] * 30,
        *(generator.prose(size) for size in (*range(40), 20_000)),
    ]
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS ids", "'y' AS row", "'z' AS end"
    )
    pieces = packing.pack_documents(
        documents_df, tokenizer_path, end_id=70_000, sequence_tokens=64
    ).collect()
    expected = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert unpack_sequences(pieces, 64) == {
        doc_id: [*encoding.ids, 70_000] for doc_id, encoding in enumerate(expected)
    }


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, vocabulary):
    generator = TextGenerator(2)
    languages = [*SYLLABLES] * 60
    documents_df = make_documents_df(
        spark, [generator.prose(100, language) for language in languages]
    )
    layouts = [
        collect_sorted_rows(
            packing.pack_documents(df, vocabulary, 1), "sequence_id", "offset", "doc_id"
        )
        for df in (documents_df, documents_df.repartition(3))
    ]
    assert layouts[0] == layouts[1]
    assert (
        np.mean(
            [
                languages[left[2]] == languages[right[2]]
                for left, right in pairwise(layouts[0])
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize(
    ("copies", "last"), [(12, [1] * 4), (11, [1, 1, 1, 9, 9, 9, 9, 9])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, copies, last
):
    documents_df = spark.createDataFrame(
        [(None, None)] * copies, "doc_id long, text string"
    )
    pieces_df = packing.pack_documents(
        documents_df, vocabulary, end_id=1, sequence_tokens=8
    )
    sequences = (
        packing.assemble_sequences(pieces_df, pad_id=9, sequence_tokens=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences] == [
        [1] * 8,
        last,
    ]
    assert sequences[1].offsets == list(range(copies - 8))


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_training_pieces(make_documents_df(spark, [])).collect() == []


def test_packed_corpus_checksums_match_tokenizer(spark, data_folder, encoder):
    folder = data_folder / "sf0.001"
    ids_by_doc = {
        row["doc_id"]: np.array(
            [*encoder.tokenizer.encode(row["text"], add_special_tokens=False).ids, 1],
            "<u4",
        )
        for row in read_table(folder, "documents")
    }
    pieces = queries.packed_documents(spark, str(folder)).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert all(
        piece.ids_crc32
        == zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
