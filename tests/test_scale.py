"""What keeps the jobs distributed when one key holds a large share of the rows."""

import re
from itertools import groupby
from random import Random
from types import SimpleNamespace

import pytest

from scorebook import session
from scorebook.functions.sql import to_named_columns
from scorebook.operators import joins, measures
from scorebook.operators.components import connected_components
from scorebook.operators.joins import look_up
from scorebook.operators.ordering import (
    MAX_GROUP_ROWS,
    Series,
    with_running_columns,
    accumulate_in_slices,
    reduce_to_first_candidates,
)
from scorebook.queries import dashboard, enrichment, players, quality, records, teams
from scorebook.queries.definitions import load_query_sql
from tests.building import deliveries, read_table, collect_sorted_rows, write_tables
from tests.comparison import assert_matches_sql

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def steps():
    """Rows of group, time, id and amount, in which group 1 and the null group are hot."""
    dice = Random(1)
    return [
        (
            dice.choice([1, 1, None, None, dice.randrange(40)]),
            dice.choice([None, *range(5)]),
            n,
            dice.randrange(-3, 9),
        )
        for n in range(600)
    ]


@pytest.mark.parametrize("span", [None, 5])
@pytest.mark.parametrize("max_group_rows", [20, MAX_GROUP_ROWS])
def test_running_totals_equal_a_plain_loop(
    spark, configure, steps, span, max_group_rows
):
    configure(NO_COALESCE_CONF)
    expected = []
    ordered = sorted(
        steps, key=lambda row: (str(row[0]), row[1] is None, row[1], row[2])
    )
    for _, group in groupby(ordered, key=lambda row: row[0]):
        amounts = []
        for _, _, row_id, amount in group:
            amounts.append(amount)
            expected.append(
                (row_id, len(amounts), sum(amounts[-span:] if span else amounts))
            )

    rows = spark.createDataFrame(steps, "team int, time int, id int, amount int")
    series = Series(
        ["team"],
        ["time", "id"],
        position="place",
        totals={"so_far": "amount"},
        span=span,
    )
    result = with_running_columns(rows, ["team"], series, max_group_rows=max_group_rows)
    assert result.columns == [*rows.columns, "place", "so_far"]
    assert ("_slice" in get_executed_plan(result)) == (max_group_rows == 20)
    assert collect_sorted_rows(result, "id", "place", "so_far") == sorted(expected)


def test_a_whole_table_is_numbered_without_a_single_partition(spark, configure):
    configure(NO_COALESCE_CONF)
    numbered = accumulate_in_slices(
        spark.range(500).selectExpr("-id AS key"),
        Series([], ["key"], position="number"),
    )
    assert collect_sorted_rows(numbered) == [(key, key + 500) for key in range(-499, 1)]
    assert "SinglePartition" not in get_executed_plan(numbered)


def test_earliest_is_exact_for_values_that_outgrow_their_bits(spark, steps):
    rows = spark.createDataFrame(steps, "team int, time int, id int, amount int")
    first = to_named_columns(
        first="min(struct(bigint(amount), bigint(time), bigint(id)))"
    )
    reduced = reduce_to_first_candidates(
        rows, ["team"], {"amount": 2, "time": 1, "id": 8}
    )
    assert collect_sorted_rows(
        reduced.groupBy("team").agg(*first)
    ) == collect_sorted_rows(rows.groupBy("team").agg(*first))
    assert reduced.count() < len(steps) / 2


def test_a_hot_key_is_split_when_its_own_aggregate_is_joined_back(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    rows = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = look_up(rows, rows.groupBy("key").count(), "key")
    assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined)


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory, awkward_folder):
    """The awkward tables plus one ball resent endlessly, and one player who is in very many matches."""
    many = range(MAX_GROUP_ROWS + 10)
    resent = (
        {"over_no": 2, "ball": 1, "batter": "A Arden", "runs_batter": n % 3}
        for n in many
    )
    everywhere = ({"match_id": 100 + n, "runs_batter": n % 5} for n in many)
    added = [
        {**ball, "delivery_seq": -100 - n}
        for n, ball in enumerate(deliveries(*resent, *everywhere))
    ]
    listed = [
        {
            "match_id": 100 + n,
            "short_name": "Ada",
            "person_uuid": "u",
            "final_player_id": 1,
        }
        for n in many
    ]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        ball_by_ball=read_table(awkward_folder, "ball_by_ball") + added,
        match_people=read_table(awkward_folder, "match_people") + listed,
        **{
            table: read_table(awkward_folder, table)
            for table in ("dim_match", "dim_player")
        },
    )


@pytest.mark.parametrize(
    "query",
    [
        records.batting_progress,
        records.batting_partnerships,
        records.build_record_tables,
        records.record_leaders,
        quality.validate_deliveries,
        enrichment.role_features,
        players.batting_form_trend,
    ],
)
def test_ordered_queries_stay_exact_with_oversized_groups(
    spark, configure, hot_folder, query
):
    configure(NO_COALESCE_CONF)
    assert_matches_sql(
        query(spark, str(hot_folder)).toArrow(),
        hot_folder,
        load_query_sql(query.__name__),
    )


def test_components_of_a_long_chain_a_hub_and_a_loop(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(150)]
    hub = [("h", f"h{n}") for n in range(300)] * 2
    labels = connected_components(
        spark.createDataFrame(
            [*chain, *hub, ("l", "l")], "node string, neighbour string"
        )
    )
    members = labels.groupBy("component").agg(
        *to_named_columns(kinds="collect_set(left(node, 1))", nodes="count(*)")
    )
    assert collect_sorted_rows(members, "kinds", "nodes") == [
        (["c"], 151),
        (["h"], 301),
        (["l"], 1),
    ]


def test_a_leaderboard_reads_only_its_columns_and_sorts_nothing_whole(
    spark, configure, awkward_folder
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(records.top_scores(spark, str(awkward_folder)))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "match_id",
        "innings_no",
        "batting_team",
        "batter",
        "runs_batter",
    ]
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 1


def test_a_shortlist_per_team_is_cut_before_the_shuffle(spark, awkward_folder):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(teams.recent_matches(spark, str(awkward_folder))),
    )


def test_a_selection_reaches_the_scans(spark, configure, awkward_folder):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    selection = measures.Selection(teams=["Reds"], formats=["T20"])
    plan = get_executed_plan(
        dashboard.sliced_measures(spark, str(awkward_folder), selection)
    )
    assert "EqualTo(batting_team,Reds)" in plan and "EqualTo(format,T20)" in plan


@pytest.mark.parametrize(
    "query",
    [
        dashboard.sliced_measures,
        dashboard.sliced_bowling_measures,
        dashboard.sliced_team_measures,
    ],
)
def test_the_chosen_matches_filter_every_scan_before_its_shuffle(
    spark, monkeypatch, awkward_folder, query
):
    def unfiltered_scans(step, is_filtered: bool = False) -> int:
        name = step.simpleString(100)
        children = step.children()
        if name.startswith("FileScan"):
            return int(
                not is_filtered and "dim_match" not in step.relation().inputFiles()[0]
            )
        is_filtered = (
            is_filtered
            and not name.startswith("Exchange")
            or bool(re.match("Broadcast.*LeftSemi", name))
        )
        return sum(
            unfiltered_scans(children.apply(number), is_filtered)
            for number in range(children.size())
        )

    assert (
        unfiltered_scans(
            query(spark, str(awkward_folder))
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
        )
        == 0
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_MATCHES", 0)
    too_many = query(spark, str(awkward_folder))
    assert (
        unfiltered_scans(too_many._jdf.queryExecution().executedPlan().initialPlan())
        > 0
    )
    assert_matches_sql(
        too_many.toArrow(), awkward_folder, load_query_sql(query.__name__)
    )


def test_intermediate_results_go_to_the_shared_folder(spark):
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_a_cluster_without_a_shared_folder_is_refused():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.create_scratch_dir(cluster)
