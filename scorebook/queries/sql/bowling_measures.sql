SELECT ['player,format', 'player', 'format', 'all'][grouping(player_id, format) + 1] AS grain, player_id, format,
       count(DISTINCT match_id) AS matches, sum(l.wickets)::BIGINT AS wickets,
       count(*) FILTER (l.wickets = 4) AS four_wickets, count(*) FILTER (l.wickets >= 5) AS five_wickets,
       sum(runs_conceded) / nullif(sum(l.wickets), 0) AS average,
       6 * sum(runs_conceded) / nullif(sum(legal_balls), 0) AS economy,
       sum(legal_balls) / nullif(sum(l.wickets), 0) AS strike_rate
FROM ($fact_bowling) l
WHERE player_id IS NOT NULL
GROUP BY CUBE (player_id, format)
HAVING count(*) > 0
