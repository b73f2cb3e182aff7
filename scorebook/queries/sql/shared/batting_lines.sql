WITH balls AS ($scored),
lines AS (
    SELECT match_id, innings_no, batter, min(batting_team) AS own_team, sum(bat)::BIGINT AS runs,
           count(*) AS balls_faced, count(*) FILTER (bat = 4) AS fours, count(*) FILTER (bat = 6) AS sixes
    FROM balls WHERE batter IS NOT NULL GROUP BY ALL
),
outs AS (
    SELECT match_id, innings_no, player_out AS batter,
           bool_or(how_out NOT IN ('', 'retired hurt', 'retired not out')) AS is_out,
           bool_or(wicket_type IS NOT NULL
                   AND how_out NOT IN ('retired hurt', 'retired not out', 'obstructing the field')) AS duck_out
    FROM balls GROUP BY ALL
)
SELECT lines.*, coalesce(is_out, false) AS dismissed, runs = 0 AND coalesce(duck_out, false) AS is_duck
FROM lines LEFT JOIN outs USING (match_id, innings_no, batter)
