-- Each measure is a fraction n / d, with a sign s that makes more of it better.
WITH all_lines AS MATERIALIZED ($team_lines),
careers AS MATERIALIZED ($player_career_by_format),
entries AS MATERIALIZED (
    FROM (
        SELECT 'innings_batting' AS board, format, player_id, match_id, innings_no, name,
               runs::HUGEINT AS n1, -1 AS s2, balls_faced::HUGEINT AS n2, 1 AS d2,
               1 AS s3, sixes::HUGEINT AS n3, 1 AS d3
        FROM all_lines
        UNION ALL
        SELECT 'innings_bowling', format, player_id, match_id, innings_no, name,
               wickets, -1, runs_conceded, 1, -1, legal_balls, 1
        FROM all_lines
        UNION ALL
        SELECT 'career_batting', format, player_id, NULL, NULL, NULL,
               runs, 1, runs, dismissals, 1, 100 * runs, balls_faced
        FROM careers
        UNION ALL
        SELECT 'career_bowling', format, player_id, NULL, NULL, NULL,
               wickets, -1, runs_conceded, wickets, -1, 6 * runs_conceded, legal_balls
        FROM careers
    )
    WHERE n1 > 0 AND d2 > 0 AND d3 > 0
)
SELECT board, format, player_id, match_id, innings_no, name,
       n1::DOUBLE AS measure_1, n2 / d2 AS measure_2, n3 / d3 AS measure_3
FROM entries e ANTI JOIN entries o
    ON o.board = e.board AND o.format IS NOT DISTINCT FROM e.format
    AND o.n1 >= e.n1 AND e.s2 * (o.n2 * e.d2 - e.n2 * o.d2) >= 0 AND e.s3 * (o.n3 * e.d3 - e.n3 * o.d3) >= 0
    AND (o.n1 > e.n1 OR o.n2 * e.d2 <> e.n2 * o.d2 OR o.n3 * e.d3 <> e.n3 * o.d3)
