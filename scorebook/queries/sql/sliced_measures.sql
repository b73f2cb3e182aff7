WITH selected AS (
    SELECT * FROM ball_by_ball JOIN dim_match USING (match_id)
    WHERE format IN ('T20', 'ODI') AND regexp_matches(season, '^20(1[2-9]|2[0-3])') AND batting_team IS NOT NULL
),
scores AS (
    SELECT match_id, innings_no, batter AS short_name, batting_team AS team,
           coalesce(sum(runs_batter), 0) AS score, count(*) AS balls
    FROM selected
    WHERE batting_team = (SELECT batting_team FROM selected GROUP BY ALL ORDER BY count(*) DESC, batting_team LIMIT 1)
    GROUP BY ALL
)
SELECT player_id, team, count(DISTINCT match_id) AS matches, sum(score)::BIGINT AS runs,
       sum(balls)::BIGINT AS balls_faced,
       count(*) FILTER (score BETWEEN 50 AND 99) AS fifties, count(*) FILTER (score >= 100) AS hundreds,
       100 * runs / balls_faced AS strike_rate
FROM scores JOIN ($links) USING (match_id, short_name)
GROUP BY player_id, team
