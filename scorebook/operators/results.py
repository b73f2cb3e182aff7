"""Derive match results from umpire reports and deliveries, and aggregate them into team records."""

from pyspark.sql import DataFrame

from scorebook.functions.scoring import RESULT_RUNS, INNINGS
from scorebook.functions.sql import to_named_columns, totals
from scorebook.functions.text import normalize_text, trim_to_null
from scorebook.operators.joins import union_by_name
from scorebook.operators.teams import EXPLODE_TEAMS_EXPR, TEAM_SCORE_AGGS, TRIMMED_TEAMS
from scorebook.operators.validation import deduplicate_deliveries

WICKETS_PER_INNINGS = 10

OUTCOME_AGGS = {
    "wins": "count_if(result = 'win' AND winner = team)",
    "losses": "count_if(result = 'win' AND winner != team)",
    "ties": "count_if(result = 'tie')",
    "draws": "count_if(result = 'draw')",
    "no_results": "count_if(result = 'no result')",
    "unknown_results": "count_if(result = 'unknown')",
}


def compute_innings_scores(balls: DataFrame) -> DataFrame:
    """Deduplicate deliveries and return the ``team``, ``runs`` and ``wickets`` of each innings."""
    return compute_scores_from_deduplicated(deduplicate_deliveries(balls))


def compute_scores_from_deduplicated(deduplicated_balls: DataFrame) -> DataFrame:
    """Return the same scores as :func:`compute_innings_scores` for deliveries that are already deduplicated."""
    score_aggs = to_named_columns(
        runs=f"sum({RESULT_RUNS})", wickets=TEAM_SCORE_AGGS["wickets"]
    )
    scores_by_raw_team = deduplicated_balls.groupBy(*INNINGS, "batting_team").agg(
        *score_aggs
    )
    min_team_expr = f"min({trim_to_null('batting_team')})"
    return scores_by_raw_team.groupBy(*INNINGS).agg(
        *to_named_columns(team=min_team_expr, **totals("runs", "wickets"))
    )


def match_results(
    matches: DataFrame, scores: DataFrame, reports: DataFrame
) -> DataFrame:
    """Derive each match's result, winner and margin from its latest report and :func:`compute_innings_scores`.

    Scores determine the result only for completed matches in which both listed teams, and no others,
    batted. Results that cannot be determined with certainty are ``unknown``.
    """
    fixtures = matches.selectExpr("match_id", *TRIMMED_TEAMS)
    report_struct = f"struct({normalize_text('status')} AS status, {trim_to_null('awarded_to')} AS awarded_to)"
    latest_reports = reports.groupBy("match_id").agg(
        *to_named_columns(report=f"max_by({report_struct}, source_order)")
    )
    match_aggs = {
        "innings": "count(*)",
        **{
            f"innings{team_no}": f"count_if(team = team{team_no})" for team_no in (1, 2)
        },
        "lead": "sum(if(team = team1, runs, -runs))",
        "last_innings": "max_by(struct(team, wickets), innings_no)",
    }
    match_summaries = (
        fixtures.join(scores, "match_id", "left")
        .groupBy(*fixtures.columns)
        .agg(*to_named_columns(**match_aggs))
    )
    result_exprs = {
        "scored": """report.status = 'completed' AND team1 != team2
                     AND innings1 > 0 AND innings2 > 0 AND innings1 + innings2 = innings""",
        "winner": """CASE WHEN scored AND lead > 0 THEN team1 WHEN scored AND lead < 0 THEN team2
                          WHEN report.status = 'awarded' AND report.awarded_to IN (team1, team2)
                          THEN report.awarded_to END""",
        "result": """CASE WHEN winner IS NOT NULL THEN 'win' WHEN scored THEN 'tie'
                          WHEN report.status = 'drawn' THEN 'draw'
                          WHEN report.status = 'abandoned' THEN 'no result' ELSE 'unknown' END""",
        "margin_type": """CASE WHEN scored IS NOT TRUE OR lead = 0 THEN NULL
                               WHEN last_innings.team = winner THEN 'wickets'
                               WHEN sign(lead) * (innings1 - innings2) < 0 THEN 'innings and runs' ELSE 'runs' END""",
        "margin": f"""CASE WHEN margin_type = 'wickets' THEN {WICKETS_PER_INNINGS} - last_innings.wickets
                           WHEN margin_type IS NOT NULL THEN abs(lead) END""",
    }
    results = match_summaries.join(latest_reports, "match_id", "left").select(
        "*", *to_named_columns(**result_exprs)
    )
    return results.select(
        *fixtures.columns, "result", "winner", "margin_type", "margin"
    )


def aggregate_results_by_opponent(results: DataFrame) -> DataFrame:
    """Count matches and outcomes per ``team`` and listed ``opponent`` from :func:`match_results`."""
    team_results = results.selectExpr("result", "winner", EXPLODE_TEAMS_EXPR).filter(
        "team IS NOT NULL"
    )
    return team_results.groupBy("team", "opponent").agg(
        *to_named_columns(matches="count(*)", **OUTCOME_AGGS)
    )


def roll_up_team_results(results_by_opponent: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_results_by_opponent` per team and per pair of distinct teams, labelled by ``grain``."""
    team_totals = (
        results_by_opponent.groupBy("team")
        .agg(*to_named_columns(**totals("matches", *OUTCOME_AGGS)))
        .selectExpr("'team' AS grain", "*")
    )
    head_to_head = results_by_opponent.filter("team != opponent").selectExpr(
        "'team,opponent' AS grain", "*"
    )
    return union_by_name([head_to_head, team_totals])
