"""Batting partnerships: the runs two batters add between consecutive wickets in an innings."""

from pyspark.sql import DataFrame

from scorebook.functions import scoring
from scorebook.functions.scoring import INNINGS, PLAYING_ORDER
from scorebook.functions.sql import to_named_columns, total, totals
from scorebook.operators.ordering import Series, with_running_columns
from scorebook.operators.validation import deduplicate_deliveries

_PARTNERSHIP_KEY = (*INNINGS, "partnership_no")


def compute_partnerships(balls: DataFrame) -> DataFrame:
    """Return each partnership with its two batters, their runs, and the ``team_score`` and ``player_out`` at its end.

    Any wicket ends a partnership, and duplicate deliveries count once. The batters are taken from the
    first delivery where both names are non-null, and sorted in code point order.
    """
    running_totals = {
        "fallen": "int(wicket <=> 1)",
        "score": "coalesce(runs_total, 0L)",
    }
    innings_series = Series(
        INNINGS, PLAYING_ORDER, position="place", totals=running_totals
    )
    required_cols = (
        "batter",
        "non_striker",
        "runs_batter",
        "runs_total",
        "wicket",
        "player_out",
    )
    deduplicated = deduplicate_deliveries(
        balls.selectExpr(
            *INNINGS, *PLAYING_ORDER, *required_cols, f"{scoring.IS_LEGAL} AS legal"
        )
    )
    sequenced = with_running_columns(
        deduplicated, INNINGS, innings_series, sized_by=balls
    )
    pair_aggs = {
        "runs": total("runs_total"),
        "runs_batter": total("runs_batter"),
        "legal_balls": "count_if(legal)",
        "first_place": "min(place)",
        "last_place": "max(place)",
        "score": "max_by(score, place)",
    }
    # Pre-aggregate by batter and non-striker so the window below processes only a few rows per partnership.
    partnership_no_expr = "int(fallen - int(wicket <=> 1) + 1)"
    dismissal_expr = "if(wicket = 1, struct(player_out), NULL)"
    by_pair = sequenced.groupBy(
        *INNINGS,
        *to_named_columns(partnership_no=partnership_no_expr, ending=dismissal_expr),
        "batter",
        "non_striker",
    )
    pair_expr = "struct(first_place, least(batter, non_striker) AS batter_a, greatest(batter, non_striker) AS batter_b)"
    first_pair_expr = f"min(nvl2(batter || non_striker, {pair_expr}, NULL)) OVER (PARTITION BY {', '.join(_PARTNERSHIP_KEY)})"
    batter_runs_aggs = {
        f"runs_{suffix}": total(f"if(batter = batter_{suffix}, runs_batter, 0)")
        for suffix in "ab"
    }
    end_state_aggs = {
        "team_score": "max_by(score, last_place)",
        "ending": "max(ending)",
    }
    partnerships = (
        by_pair.agg(*to_named_columns(**pair_aggs))
        .selectExpr("*", f"{first_pair_expr} AS opening")
        .selectExpr("*", "opening.batter_a", "opening.batter_b")
        .groupBy(*_PARTNERSHIP_KEY, "batter_a", "batter_b")
        .agg(
            *to_named_columns(
                **totals("runs"),
                **batter_runs_aggs,
                **totals("legal_balls"),
                **end_state_aggs,
            )
        )
    )
    return partnerships.selectExpr(
        "*", "ending IS NULL AS unbroken", "ending.player_out"
    ).drop("ending")
