"""Team scoring in the opening, middle and closing overs of a limited-overs innings."""

from pyspark.sql import DataFrame

from scorebook.functions import rates
from scorebook.functions.sql import to_named_columns, is_in, quote, totals
from scorebook.functions.text import trim_to_null
from scorebook.operators.teams import TEAM_SCORE_AGGS

# Zero-based first over of the middle and closing phases, by format.
PHASE_START_OVERS = {"T20": (6, 16), "ODI": (10, 40), "ODM": (10, 40)}


def compute_phase_scoring(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate matches batted, score and run rate per ``team``, ``format`` and ``phase``.

    Innings after the second are tie-breakers and are excluded, as are deliveries without a team.
    Deliveries with a null over number are assigned to the ``unknown`` phase.
    """
    # The format is only known after the join, so pre-aggregate into over buckets using the phase boundaries of all formats.
    boundaries = sorted(
        {
            start
            for phase_starts in PHASE_START_OVERS.values()
            for start in phase_starts
        },
        reverse=True,
    )
    bucket_cases = " ".join(
        f"WHEN over_no >= {start} THEN {start}" for start in boundaries
    )
    group_cols = to_named_columns(
        team=trim_to_null("batting_team"),
        from_over=f"CASE {bucket_cases} WHEN over_no IS NOT NULL THEN 0 END",
    )
    per_bucket = (
        balls.filter("innings_no <= 2")
        .groupBy("match_id", *group_cols)
        .agg(*to_named_columns(**TEAM_SCORE_AGGS))
    )

    phase_cases = " ".join(
        f"WHEN format = {quote(match_format)} AND from_over >= {start} THEN {quote(phase)}"
        for match_format, (middle_start, closing_start) in PHASE_START_OVERS.items()
        for phase, start in (("closing", closing_start), ("middle", middle_start))
    )
    phase_cols = to_named_columns(
        phase=f"CASE WHEN from_over IS NULL THEN 'unknown' {phase_cases} ELSE 'opening' END"
    )
    limited_overs_matches = matches.filter(is_in("format", PHASE_START_OVERS)).select(
        "match_id", "format"
    )
    with_format = per_bucket.filter("team IS NOT NULL").join(
        limited_overs_matches, "match_id"
    )
    per_match = with_format.groupBy("match_id", "team", "format", *phase_cols).agg(
        *to_named_columns(**totals(*TEAM_SCORE_AGGS))
    )
    per_phase = per_match.groupBy("team", "format", "phase").agg(
        *to_named_columns(matches="count(*)", **totals(*TEAM_SCORE_AGGS))
    )
    return per_phase.selectExpr("*", f"{rates.RUN_RATE} AS run_rate")
