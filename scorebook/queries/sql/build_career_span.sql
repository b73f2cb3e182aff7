SELECT player_id, display_name, short_name, min(match_date) AS career_start, max(match_date) AS career_end,
       nullif(count(match_id), 0) AS dataset_matches
FROM dim_player
LEFT JOIN (SELECT match_id, batter AS short_name FROM ball_by_ball UNION SELECT match_id, bowler FROM ball_by_ball)
    USING (short_name)
LEFT JOIN dim_match USING (match_id)
GROUP BY player_id, display_name, short_name
