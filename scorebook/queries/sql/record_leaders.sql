WITH entries AS (
    SELECT record AS board, match_id, innings_no, over_no, player, value
    FROM ($build_record_tables) WHERE record NOT IN ('maidens', 'not_out')
    UNION ALL
    SELECT 'dot_balls', match_id, NULL, NULL, bowler, dot_balls FROM ($build_bowler_dot_balls) WHERE bowler IS NOT NULL
)
SELECT board, (row_number() OVER best_first)::INT AS rank, match_id, innings_no, over_no, player, value
FROM entries
WINDOW best_first AS (
    PARTITION BY board
    ORDER BY CASE WHEN board LIKE 'fastest%' THEN value ELSE -value END, match_id, innings_no, over_no, player
)
QUALIFY rank <= CASE board WHEN 'dot_balls' THEN 20 ELSE 10 END
