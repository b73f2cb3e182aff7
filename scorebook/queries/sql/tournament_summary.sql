SELECT event_name, $competition_figures FROM ($match_summary) m GROUP BY event_name
