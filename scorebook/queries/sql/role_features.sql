WITH play AS (
    SELECT player_id, count(DISTINCT match_id) AS matches, count(*) FILTER (part = 3) AS balls,
           count(DISTINCT (match_id, innings_no)) FILTER (part = 3) AS bowl_innings,
           count(DISTINCT match_id) FILTER (part = 3) AS bowl_matches
    FROM dim_player LEFT JOIN ($named_players) USING (player_id) GROUP BY ALL
)
SELECT player_id, matches, count(position) AS bat_innings, avg(position) AS mean_position,
       median(position)::DOUBLE AS median_position,
       coalesce(avg((position <= 3)::INT), 0) AS top_three_share,
       coalesce(avg((position <= 4)::INT), 0) AS top_four_share,
       coalesce(avg((position BETWEEN 4 AND 7)::INT), 0) AS middle_share,
       balls, bowl_innings, bowl_matches,
       coalesce(bowl_matches / nullif(matches, 0), 0) AS share,
       coalesce(balls / nullif(matches, 0), 0) AS bpm,
       coalesce(balls / nullif(bowl_innings, 0), 0) AS bpi
FROM play LEFT JOIN ($batting_positions) USING (player_id)
GROUP BY ALL
