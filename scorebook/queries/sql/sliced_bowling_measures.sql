WITH busiest AS (
    SELECT batting_team FROM ball_by_ball SEMI JOIN ($limited_overs) USING (match_id) WHERE batting_team IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, batting_team LIMIT 1
)
SELECT player_id, bowling_team AS team, count(DISTINCT match_id) AS matches,
       sum(f.legal_balls)::BIGINT AS legal_balls, sum(f.runs_conceded)::BIGINT AS runs_conceded,
       sum(f.wickets)::BIGINT AS wickets, count(*) FILTER (f.wickets = 4) AS four_wickets,
       count(*) FILTER (f.wickets >= 5) AS five_wickets,
       sum(f.runs_conceded) / nullif(sum(f.wickets), 0) AS average,
       6 * sum(f.runs_conceded) / nullif(sum(f.legal_balls), 0) AS economy,
       sum(f.legal_balls) / nullif(sum(f.wickets), 0) AS strike_rate
FROM ($fact_bowling) f SEMI JOIN ($limited_overs) USING (match_id)
WHERE player_id IS NOT NULL AND bowling_team = (FROM busiest)
GROUP BY player_id, bowling_team
