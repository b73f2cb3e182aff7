"""Aggregations for the live tables.

All results are built from order-independent aggregates (count, sum, min and max), so no watermark
is needed and any arrival order produces the same table.
"""

from pyspark.sql import DataFrame

from scorebook.functions import scoring
from scorebook.functions.scoring import BALL_KEY, INNINGS, OVER
from scorebook.functions.sql import to_named_columns, total, totals
from scorebook.functions.text import ALL_NULL_MARKERS, outside_id, trimmed
from scorebook.operators.ordering import first_per_key
from scorebook.operators.repeats import (
    build_suspect_overs_filter,
    split_by_bloom_filter,
)
from scorebook.sources import documents

_SCORE_COLUMNS = ("deliveries", "runs", "wickets")


def summarize_documents(files_df: DataFrame) -> DataFrame:
    """Reduce each parseable document to the fields needed for match totals, dropping its body."""
    scores_df = documents.scores(documents.parse_all_versions(files_df))
    return scores_df.selectExpr(
        "match_id",
        "modified_at",
        "file_no",
        "info.match_type AS format",
        *_SCORE_COLUMNS,
    )


def match_totals(summaries_df: DataFrame) -> DataFrame:
    """Return the latest :func:`summarize_documents` record and the number of ``versions`` for each match."""
    latest_expr = (
        f"max(struct(modified_at, file_no, format, {', '.join(_SCORE_COLUMNS)}))"
    )
    return (
        summaries_df.groupBy("match_id")
        .agg(*to_named_columns(latest=latest_expr, versions="count(*)"))
        .selectExpr(
            "match_id",
            "latest.file_no",
            "versions",
            *(f"latest.{name}" for name in ("format", *_SCORE_COLUMNS)),
        )
    )


def best_profiles(fetches_df: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Return the latest value of each attribute per external ID, ignoring nulls and null markers."""

    def build_latest_value_expr(column: str) -> str:
        timestamped_expr = (
            f"struct(fetched_at, source_order, {trimmed(column)} AS value)"
        )
        candidate_expr = (
            f"if({ALL_NULL_MARKERS.matches(column)}, NULL, {timestamped_expr})"
        )
        return f"max({candidate_expr}).value"

    latest_value_exprs = {name: build_latest_value_expr(name) for name in attributes}
    return (
        fetches_df.filter(f"{outside_id('key_profile')} IS NOT NULL")
        .groupBy(*to_named_columns(key_profile=outside_id("key_profile")))
        .agg(
            *to_named_columns(
                **latest_value_exprs,
                fetches="count(*)",
                last_fetched_at="max(fetched_at)",
            )
        )
    )


def extract_ball_scores(balls_df: DataFrame) -> DataFrame:
    """Select the columns needed for the scoreboard, dropping deliveries with a null over or ball number."""
    return balls_df.filter("over_no IS NOT NULL AND ball IS NOT NULL").selectExpr(
        *BALL_KEY,
        "delivery_seq",
        "batter",
        "runs_total",
        "wicket",
        f"{scoring.IS_LEGAL} AS legal",
    )


def build_scoreboard(ball_scores_df: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_ball_scores` output by innings. Of duplicate balls, the lowest ``delivery_seq`` is kept."""
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        ball_scores_df, build_suspect_overs_filter(ball_scores_df), OVER
    )
    deduplicated_df = unique_df.union(
        first_per_key(possible_duplicates_df, BALL_KEY, ["delivery_seq"])
    )
    score_exprs = {
        "deliveries": "count(*)",
        "runs": total("runs_total"),
        "wickets": "count_if(wicket = 1)",
        "legal_balls": "count_if(legal)",
    }
    # max(struct) forces a sort-based aggregation, so pack over and ball into one bigint until few rows remain.
    packed_position_expr = f"shiftleft(bigint(over_no), 32) + (ball + {2**31}L)"
    over_no_expr = "int(shiftright(place, 32))"
    ball_expr = f"int((place & {2**32 - 1}L) - {2**31}L)"
    last_ball_expr = f"max(struct({over_no_expr} AS last_over, {ball_expr} AS last_ball, batter AS last_batter))"
    return (
        deduplicated_df.groupBy(*INNINGS, "batter")
        .agg(*to_named_columns(**score_exprs, place=f"max({packed_position_expr})"))
        .groupBy(*INNINGS)
        .agg(*to_named_columns(**totals(*score_exprs), last=last_ball_expr))
        .selectExpr(*INNINGS, *score_exprs, "last.*")
    )
