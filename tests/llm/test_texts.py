"""Test vectorized text operations against plain Python, along with the DataFrame and calibration helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import texts
from scorebook.llm.fitting import fit_isotonic
from scorebook.llm.frames import balanced_sample, broadcast_if_small, sum_over_batches
from tests.llm.prose import get_executed_plan


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aB \n\t\xa0é\x00", max_size=12), min_size=2, max_size=6),
    st.integers(1, 4),
)
def test_shingles_match_whitespace_split(batch, shingle_size):
    words = texts.split_words(pa.array(batch)[1:], texts.CASE_PRESERVING_TABLE)
    starts, stops, offsets = words.shingles(shingle_size)
    shingles = [
        bytes(words.data[words.edges[a] : words.edges[b] - 1]).decode()
        for a, b in zip(starts, stops)
    ]
    for text, start, end in zip(batch[1:], offsets, offsets[1:]):
        tokens = re.findall(r"[^ \n\t]+", text)
        num_shingles = max(len(tokens) - shingle_size + 1, bool(tokens))
        assert shingles[start:end] == [
            " ".join(tokens[index : index + shingle_size])
            for index in range(num_shingles)
        ]
    hashes = words.shingle_hashes(shingle_size, words.hashes())[0]
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


def test_slices_respect_size_limits_and_preserve_all_rows():
    batch = pa.array(["a" * 400_000] * 5 + ["b" * 3_000_000] + [""] * 5000)
    chunks = list(texts.iter_slices(batch))
    assert pa.concat_arrays(chunks) == batch
    assert all(
        len(chunk) == 1 or len(texts.get_utf8_buffers(chunk)[0]) <= texts.SLICE_BYTES
        for chunk in chunks
    )
    assert max(map(len, chunks)) == texts.SLICE_ROWS


def test_normalization_preserves_character_count():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert len(texts.normalize_texts(pa.array([all_chars]))[0].as_py()) == len(
        all_chars
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 3000, 0, id) AS value", "CASE WHEN id > 9 THEN id > 8900 END AS label"
    )
    sample = balanced_sample(df, 200)
    assert sample == balanced_sample(df.repartition(3), 200)
    assert (
        sample["label"].to_pylist().count(True) == 99 and 140 < sample.num_rows <= 200
    )
    assert len(set(sample["value"].to_pylist())) == sample.num_rows


def test_sum_over_batches_includes_every_partition(spark):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()], float)

    assert sum_over_batches(
        spark.range(0, 30, 1, 20), count_and_sum, (2,)
    ).tolist() == [30, 435]


def test_broadcasts_only_tables_within_row_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = [
        get_executed_plan(
            spark.range(9).join(broadcast_if_small(spark.range(5), max_rows), "id")
        )
        for max_rows in (5, 4)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_isotonic_regression_pools_adjacent_violators(spark):
    scored_rows = [
        (-9.0, 0),
        (0.2, 1),
        (0.3, 0),
        (0.4, 0),
        (0.6, 1),
        (0.6, 0),
        (0.8, 1),
        (7.0, 1),
    ]
    calibrate = fit_isotonic(
        spark.createDataFrame(scored_rows, "score double, label int"),
        0.0,
        1.0,
        default=0.5,
    )
    assert np.allclose(
        calibrate(np.array([-1, 0.1, 0.2, 0.4, 0.6, 0.7, 2])),
        [0, 1 / 6, 1 / 3, 1 / 3, 0.5, 0.75, 1],
    )
