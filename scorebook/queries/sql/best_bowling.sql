SELECT (row_number() OVER (ORDER BY wickets DESC, runs_conceded, match_id, innings_no, bowler NULLS LAST))::INT AS rank,
       *
FROM ($build_innings_bowling)
QUALIFY rank <= 20
