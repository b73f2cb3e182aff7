WITH lines AS ($batting_lines),
totals AS (
    SELECT 'maidens' AS board, bowler AS player, sum(maidens)::BIGINT AS total FROM ($build_bowler_maidens) GROUP BY ALL
    UNION ALL SELECT 'ducks', batter, count(*) FROM lines WHERE is_duck GROUP BY ALL
    UNION ALL SELECT 'not_outs', batter, count(*) FROM lines WHERE NOT dismissed GROUP BY ALL
)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY total DESC, player))::INT AS rank, player, total
FROM totals
WHERE player IS NOT NULL AND total > 0
QUALIFY rank <= CASE board WHEN 'not_outs' THEN 10 ELSE 20 END
