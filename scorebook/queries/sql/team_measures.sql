SELECT team, format, $team_figures FROM ($team_balls) GROUP BY team, format
