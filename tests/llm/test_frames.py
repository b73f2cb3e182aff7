"""Test lookup joins that minimize shuffling of document text against plain joins."""

import pytest
from pyspark.sql import functions as F

from scorebook.llm import frames
from scorebook.llm.key_filter import KeyFilter
from scorebook.session import materialize
from tests.building import collect_sorted_rows
from tests.llm.prose import get_executed_plan


@pytest.fixture(scope="module")
def documents(spark):
    """Return documents with null and duplicate ids, a narrower id type than the lookup key, and a colliding column name."""
    columns = (
        "int(nullif(id % 900, 7)) AS doc_id",
        "string(id) AS text",
        "'own' AS listed",
    )
    return materialize(spark.range(1000).selectExpr(*columns))


@pytest.fixture(scope="module")
def listing(spark):
    ids = "concat(sequence(-30L, 2000L, 9), array(NULL, 6, 1L << 40))"
    return materialize(spark.sql(f"SELECT explode({ids}) AS listed"))


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_rows", [0, 1000], ids=["filtered", "broadcast"])
def test_filtered_and_broadcast_joins_match_plain_join(
    configure, monkeypatch, documents, listing, max_rows, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_rows)
    joined = frames.join_lookup(documents, F.col("doc_id"), listing, how)
    expected = documents.join(
        listing, documents["doc_id"].eqNullSafe(listing["listed"]), how
    )
    assert joined.columns == expected.columns and collect_sorted_rows(
        joined, "text"
    ) == collect_sorted_rows(expected, "text")
    assert ("BroadcastExchange" in get_executed_plan(joined)) == bool(max_rows)


def test_rows_are_filtered_before_shuffle(configure, monkeypatch, documents, listing):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    plan = get_executed_plan(frames.join_lookup(documents, F.col("doc_id"), listing))
    assert plan.index("Exchange") < plan.index("ArrowEvalPython")


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    filtered = keys.filter(KeyFilter.of(keys.filter("id < 1000")).passes(F.col("key")))
    true_positives, false_positives = filtered.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert true_positives == 1000 and false_positives < 50
