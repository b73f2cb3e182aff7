SELECT match_id, innings_no, batting_team,
       CASE WHEN batting_team = team1 THEN team2 WHEN batting_team = team2 THEN team1 END AS fielding_team,
       match_date, format, season, event_name
FROM (SELECT match_id, innings_no, min(batting_team) AS batting_team FROM ball_by_ball GROUP BY ALL)
LEFT JOIN dim_match USING (match_id)
