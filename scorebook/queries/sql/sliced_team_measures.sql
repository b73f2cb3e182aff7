SELECT team, $team_figures FROM ($team_balls) SEMI JOIN ($limited_overs) USING (match_id) GROUP BY team
