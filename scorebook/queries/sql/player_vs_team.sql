SELECT player_id, opponent_team, $career_figures FROM ($linked_lines) l GROUP BY player_id, opponent_team
