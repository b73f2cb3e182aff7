SELECT player_id, format, $career_figures FROM ($linked_lines) l GROUP BY player_id, format
