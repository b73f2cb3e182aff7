SELECT player_id, season, $career_figures FROM ($linked_lines) l GROUP BY player_id, season
