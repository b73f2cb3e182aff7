SELECT season, $competition_figures FROM ($match_summary) m GROUP BY season
