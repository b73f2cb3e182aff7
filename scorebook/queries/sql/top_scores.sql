SELECT (row_number() OVER (ORDER BY runs DESC, match_id, innings_no, batting_team NULLS LAST, batter NULLS LAST))::INT
           AS rank, *
FROM ($build_innings_batting)
QUALIFY rank <= 20
