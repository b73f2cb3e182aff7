SELECT player_id, match_id, count(*) FILTER (part = 1) AS balls_faced,
       count(*) FILTER (part = 2) AS balls_backing_up, count(*) FILTER (part = 3) AS balls_bowled
FROM (SELECT match_id, unnest([batter, non_striker, bowler]) AS short_name, unnest([1, 2, 3]) AS part FROM ball_by_ball)
JOIN ($links) USING (match_id, short_name)
GROUP BY ALL
