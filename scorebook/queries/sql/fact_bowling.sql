SELECT b.match_id, innings_no, bowler, player_id, fielding_team AS bowling_team, t.batting_team AS opponent_team,
       match_date, format, season, event_name,
       count(*) FILTER (legal) AS legal_balls, coalesce(sum(innings_charge), 0)::BIGINT AS runs_conceded,
       count(*) FILTER (credited) AS wickets, sum(wides + noballs)::BIGINT AS extras_conceded
FROM ($scored) b
JOIN ($innings_teams) t USING (match_id, innings_no)
LEFT JOIN ($links) k ON k.match_id = b.match_id AND short_name = bowler
WHERE bowler IS NOT NULL
GROUP BY ALL
