"""Upserting match documents into stored tables, and building career totals from the documents alone."""

from pyspark.sql import DataFrame

from scorebook.functions.scoring import BALL_KEY
from scorebook.functions.sql import to_named_columns
from scorebook.operators import records
from scorebook.operators.checks import changes
from scorebook.operators.joins import broadcast_if_small, look_up, union_by_name
from scorebook.operators.ordering import first_per_key, with_global_row_number
from scorebook.operators.players import CAREER_AGGS
from scorebook.operators.repeats import split_duplicate_candidates
from scorebook.operators.teams import TEAM_SCORE_AGGS
from scorebook.session import materialize

# Extras types are keys in a match document, so match them exactly rather than by substring.
_HAS_NO_WIDE_OR_NO_BALL = (
    "(arrays_overlap(split(extras_type, ','), array('wides', 'noballs')) IS NOT TRUE)"
)


def diff_balls(
    balls: DataFrame, replaced_matches: DataFrame, received_balls: DataFrame
) -> DataFrame:
    """Diff the received deliveries of ``replaced_matches`` against the stored delivery log, ball by ball.

    Only the first row for each complete ball key is compared. Other stored rows are reported as lost,
    and other received rows as added. ``delivery_seq`` identifies the stored row that a change affects.
    """
    match_ids_df = broadcast_if_small(replaced_matches.select("match_id"))
    has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in BALL_KEY)

    def deduplicate_balls(
        rows: DataFrame, order_col: str, change_type: str
    ) -> tuple[DataFrame, DataFrame]:
        rows = materialize(rows.join(match_ids_df, "match_id", "left_semi"))
        candidates_df, unique_df = split_duplicate_candidates(
            rows.filter(has_complete_key)
        )
        first_df = first_per_key(candidates_df, BALL_KEY, [order_col])
        # Force a sort-merge join: deliveries compress so well in Parquet that Spark would broadcast millions of rows.
        duplicates_df = candidates_df.join(
            first_df.select("match_id", order_col).hint("merge"),
            ["match_id", order_col],
            "left_anti",
        )
        excluded_df = union_by_name(
            [duplicates_df, rows.filter(f"NOT ({has_complete_key})")]
        )
        labelled_df = excluded_df.selectExpr(
            *BALL_KEY, order_col, "'ball' AS column_name", f"'{change_type}' AS change"
        )
        return union_by_name([unique_df, first_df]), labelled_df

    before_df, lost_df = deduplicate_balls(balls, "delivery_seq", "ball_lost")
    after_df, added_df = deduplicate_balls(received_balls, "seq", "ball_added")
    value_cols = [name for name in after_df.columns if name not in (*BALL_KEY, "seq")]
    diff_df = changes(
        before_df, after_df, BALL_KEY, value_cols, "ball", carried=["delivery_seq"]
    )
    return union_by_name([diff_df, lost_df, added_df]).select(diff_df.columns)


def exclude_received_matches(rows: DataFrame, received: DataFrame) -> DataFrame:
    """Return the rows whose ``match_id`` is not in ``received``."""
    return rows.join(received.selectExpr("match_id"), "match_id", "left_anti").select(
        rows.columns
    )


def assign_delivery_seq(deliveries: DataFrame, last_seq: int) -> DataFrame:
    """Replace ``seq`` with the log's ``delivery_seq``, numbered after ``last_seq`` by match and playing order."""
    return with_global_row_number(
        deliveries, "match_id", "seq", "delivery_seq", after=last_seq
    ).drop("seq")


def summarise_merge(
    stored_ids: DataFrame, received: DataFrame, matches: DataFrame, balls: DataFrame
) -> DataFrame:
    """Return the merge action and current totals for each match in the merged ``matches`` and ``balls``.

    ``stored_ids`` has one row for each match that existed before the merge.
    """
    score_aggs = {
        name: TEAM_SCORE_AGGS[name] for name in ("deliveries", "runs", "wickets")
    }
    actions_df = (
        received.selectExpr("match_id")
        .join(
            stored_ids.selectExpr("match_id", "true AS was_stored"), "match_id", "left"
        )
        .selectExpr("match_id", "nvl2(was_stored, 'replaced', 'inserted') AS action")
    )
    return (
        matches.join(actions_df, "match_id", "left")
        .join(
            balls.groupBy("match_id").agg(*to_named_columns(**score_aggs)),
            "match_id",
            "full",
        )
        .selectExpr(
            "match_id",
            "coalesce(action, 'kept') AS action",
            "venue",
            *(f"coalesce({name}, 0) AS {name}" for name in score_aggs),
        )
    )


def person_batting(deliveries: DataFrame, uuids: DataFrame) -> DataFrame:
    """Return batting figures per innings with the batter's UUID from the match registry, if any."""
    batter_uuids_df = uuids.withColumnRenamed("name", "batter")
    return look_up(
        records.batter_innings(deliveries), batter_uuids_df, ["match_id", "batter"]
    )


def person_bowling(deliveries: DataFrame, uuids: DataFrame) -> DataFrame:
    """Return bowling figures per innings with the bowler's UUID from the match registry, if any."""
    innings_df = records.bowler_innings(deliveries, is_legal=_HAS_NO_WIDE_OR_NO_BALL)
    return look_up(
        innings_df, uuids.withColumnRenamed("name", "bowler"), ["match_id", "bowler"]
    )


def person_careers(
    batting: DataFrame, bowling: DataFrame, *dimensions: str
) -> DataFrame:
    """Aggregate career totals by UUID and ``dimensions``.

    Grouping by UUID separates people who share a name and keeps a career together across name changes.
    """
    career_aggs = {
        name: CAREER_AGGS[name]
        for name in ("matches", "runs", "balls_faced", "legal_balls", "wickets")
    }
    identified_df = union_by_name([batting, bowling]).filter("person_uuid IS NOT NULL")
    return identified_df.groupBy("person_uuid", *dimensions).agg(
        *to_named_columns(**career_aggs)
    )
