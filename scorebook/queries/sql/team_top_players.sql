WITH balls AS (
    SELECT *, trim(batting_team, $space) AS batting_side, trim(team1, $space) AS first_side,
           trim(team2, $space) AS second_side
    FROM ($scored) LEFT JOIN dim_match USING (match_id)
),
deeds AS (
    SELECT 'batting' AS board, match_id, batter AS short_name, batting_side AS team, bat AS worth FROM balls
    UNION ALL
    SELECT 'bowling', match_id, bowler,
           CASE batting_side WHEN first_side THEN second_side WHEN second_side THEN first_side END, credited::INT
    FROM balls
)
SELECT team, board, (row_number() OVER (PARTITION BY team, board ORDER BY sum(worth) DESC, player_id))::INT AS rank,
       player_id, sum(worth)::BIGINT AS total
FROM deeds JOIN ($links) USING (match_id, short_name)
WHERE team <> ''
GROUP BY team, board, player_id
HAVING total > 0
QUALIFY rank <= 5
