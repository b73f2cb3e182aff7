WITH batted AS (
    SELECT player_id, l.match_id, min(batter) AS batter, min(own_team) AS batting_team,
           sum(COLUMNS(['runs', 'balls_faced', 'fours', 'sixes']))::BIGINT,
           count(*) FILTER (dismissed) AS dismissals, count(*) FILTER (NOT dismissed) AS not_out
    FROM ($batting_lines) l JOIN ($links) k ON k.match_id = l.match_id AND short_name = batter
    GROUP BY player_id, l.match_id
)
SELECT player_id, batter, match_id, match_date, format, season, batting_team,
       CASE WHEN batting_team = team1 THEN team2 WHEN batting_team = team2 THEN team1 END AS opponent_team,
       runs, balls_faced, fours, sixes, round_even(100 * runs / balls_faced * 100, 0) / 100 AS strike_rate,
       dismissals, not_out
FROM batted LEFT JOIN dim_match USING (match_id)
