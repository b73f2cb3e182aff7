SELECT team, $team_figures FROM ($team_balls) GROUP BY team
