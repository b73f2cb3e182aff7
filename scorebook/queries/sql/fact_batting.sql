SELECT l.match_id, innings_no, batter, player_id, batting_team, fielding_team AS opponent_team,
       match_date, format, season, event_name, runs, balls_faced, fours, sixes, dismissed
FROM ($batting_lines) l
JOIN ($innings_teams) USING (match_id, innings_no)
LEFT JOIN ($links) k ON k.match_id = l.match_id AND short_name = batter
