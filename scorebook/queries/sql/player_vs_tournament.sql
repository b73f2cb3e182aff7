SELECT player_id, event_name, $career_figures FROM ($linked_lines) l GROUP BY player_id, event_name
