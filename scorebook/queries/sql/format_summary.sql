SELECT format, $competition_figures FROM ($match_summary) m GROUP BY format
