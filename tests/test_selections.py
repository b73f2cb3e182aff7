"""Tests that selections served from pre-aggregated cells match filtering the fact rows directly."""

from pathlib import Path
from random import Random

import pytest

from scorebook.errors import MissingInputError
from scorebook.operators.selections import FILTERS, evaluate_selections, selection_cells
from scorebook.plans import dashboard, facts
from scorebook.plans.workspace import Workspace
from scorebook.session import materialize
from tests.building import deliveries, collect_sorted_rows
from tests.test_jobs import PEOPLE

SELECTIONS_SCHEMA = ", ".join(
    ["number int", *(f"{name} array<{dtype}>" for name, (_, dtype) in FILTERS.items())]
)


@pytest.fixture(scope="module")
def both_facts(spark, awkward_folder):
    ws = Workspace.temporary(spark, str(awkward_folder))
    return facts.build_fact_batting(ws).rows, facts.build_fact_bowling(ws).rows


@pytest.mark.parametrize(
    "regular_matches",
    [0, 3, 1000],
    ids=["all regulars", "some regulars", "no regulars"],
)
def test_all_filter_combinations_count_each_fact_row_and_match_once(
    spark, both_facts, regular_matches
):
    batting_df, bowling_df = both_facts
    fact_rows = [
        row.asDict() | {"team": row.batting_team} for row in batting_df.collect()
    ]
    fact_rows += [
        row.asDict() | {"team": row.bowling_team} for row in bowling_df.collect()
    ]
    rng, selections, expected = Random(1), [], []
    fact_rows.sort(key=repr)
    for selection_id in range(64 * 6):
        sample = rng.sample(fact_rows, rng.choice([0, 1, 3, 10, 30, 30]))
        filters = {
            col: [row[col] for row in sample]
            for bit, (col, _) in enumerate(FILTERS.values())
            if selection_id >> bit & 1
        }
        selections.append(
            (selection_id, *(filters.get(col) for col, _ in FILTERS.values()))
        )
        matching_rows = [
            row
            for row in fact_rows
            if all(row[col] is not None and row[col] in filters[col] for col in filters)
        ]
        totals = (
            sum(row.get(name, 0) for row in matching_rows)
            for name in ("runs", "wickets")
        )
        expected.append(
            (selection_id, len({row["match_id"] for row in matching_rows}), *totals)
        )

    cells_df = materialize(selection_cells(batting_df, bowling_df, regular_matches))
    result_df = evaluate_selections(
        cells_df, spark.createDataFrame(selections, SELECTIONS_SCHEMA)
    )
    assert (
        collect_sorted_rows(result_df, "number", "matches", "runs", "wickets")
        == expected
    )


def test_team_and_player_in_every_match_each_aggregate_to_one_cell(spark, both_facts):
    batting_df, bowling_df = both_facts
    skewed_exprs = {
        "match_id": "id DIV 2",
        "batting_team": "if(id % 2 = 0, 'Reds', string(id))",
        "player_id": "if(id % 2 = 0, 0, id)",
    }
    columns = (
        f"{skewed_exprs.get(name, f'CAST(NULL AS {dtype})')} AS {name}"
        for name, dtype in batting_df.dtypes
    )
    cells_df = selection_cells(
        spark.range(4000).selectExpr(*columns), bowling_df.limit(0)
    )
    rollup_df = cells_df.filter("team = 'Reds' AND level != 'match'")
    assert collect_sorted_rows(rollup_df, "level", "matches") == [
        ("player", 2000),
        ("team", 2000),
    ]


def test_serving_requires_only_stored_cells_and_is_read_only(
    spark, workspace, tmp_path
):
    build_ws = workspace(
        ball_by_ball=deliveries({"runs_batter": 4}), dim_match=[], match_people=PEOPLE
    )
    selections = [
        ("Ada", [1, 1], "old"),
        ("Ada", [1], "old"),
        ("nobody", [], "old"),
        ("all", None, "old"),
    ]
    selections_df = spark.createDataFrame(
        selections, "title string, player_ids array<int>, runs string"
    )
    selections_df.write.parquet(f"{tmp_path}/ask/selections")
    serving_ws = Workspace(spark, f"{tmp_path}/ask", build_ws.store.root)
    with pytest.raises(MissingInputError, match="selection_cells"):
        dashboard.serve_dashboard_selections(serving_ws)

    cells_df = dashboard.build_selection_cells(build_ws).rows
    files_before = set(Path(build_ws.store.root).rglob("*"))
    result_df = dashboard.serve_dashboard_selections(serving_ws).rows
    assert collect_sorted_rows(
        result_df, "title", "matches", "runs", "strike_rate", "economy"
    ) == [
        *[("Ada", 1, 4, 400.0, None)] * 2,
        ("all", 1, 4, 400.0, 24.0),
        ("nobody", 0, 0, None, None),
    ]
    assert set(Path(build_ws.store.root).rglob("*")) == files_before
    assert (
        evaluate_selections(
            cells_df, spark.createDataFrame([], SELECTIONS_SCHEMA)
        ).collect()
        == []
    )
