WITH listed AS (
    SELECT match_id, m.short_name AS name, count(DISTINCT final_player_id) AS ids, count(player_id) AS known
    FROM match_people m LEFT JOIN dim_player ON player_id = final_player_id GROUP BY ALL
)
SELECT name,
       CASE WHEN ids IS NULL THEN 'not_listed' WHEN ids = 0 THEN 'no_id' WHEN ids > 1 THEN 'ambiguous'
            WHEN known = 0 THEN 'unknown_id' END AS reason,
       count(*) AS appearances, count(DISTINCT match_id) AS matches, min(match_id) AS first_match_id,
       coalesce(sum(scored), 0)::BIGINT AS runs
FROM (SELECT match_id, unnest([batter, bowler]) AS name, unnest([runs_batter, 0]) AS scored FROM ball_by_ball)
LEFT JOIN listed USING (match_id, name)
WHERE name IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
