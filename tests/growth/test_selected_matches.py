"""Query plan tests for counting distinct matches in a dashboard selection."""

import pytest

from scorebook.operators import selections
from scorebook.session import materialize
from tests.building import collect_sorted_rows
from tests.growth.plans import get_physical_plan


@pytest.mark.parametrize("probes_per_lot", [1, 200])
def test_selection_is_not_shuffled_once_per_match(spark, monkeypatch, probes_per_lot):
    monkeypatch.setattr(selections, "PROBES_PER_LOT", probes_per_lot, raising=False)
    dimension_exprs = (
        f"'x' AS {name}"
        for name in ("format", "event_name", "season", "batting_team", "bowling_team")
    )
    measure_columns = (
        "runs",
        "balls_faced",
        "fours",
        "sixes",
        "legal_balls",
        "runs_conceded",
        "wickets",
    )
    # Player 0 appears in all 40 matches; players 1 to 8 appear in five matches each.
    player_exprs = (
        "id DIV 2 AS match_id",
        "if(id % 2 = 0, 0, id DIV 2 % 8 + 1) AS player_id",
        "false AS dismissed",
    )
    player_stats = spark.range(80).selectExpr(
        *player_exprs, *dimension_exprs, *(f"1L AS {name}" for name in measure_columns)
    )
    cells = materialize(selections.selection_cells(player_stats, player_stats.limit(0)))
    selections_df = spark.createDataFrame(
        [(1, [1, 2, 3]), (2, [0, 1, 2])], "number int, player_ids array<long>"
    )
    results = selections.evaluate_selections(cells, selections_df)
    assert collect_sorted_rows(results, "number", "matches", "runs") == [
        (1, 15, 15),
        (2, 40, 50),
    ]
    shuffles = [
        line
        for line in get_physical_plan(results).toString().splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any(
        "_question" in line and "match_id#" in line for line in shuffles
    )
