SELECT team, event_name, $team_figures FROM ($team_balls) GROUP BY team, event_name
