SELECT venue, $competition_figures FROM ($match_summary) m GROUP BY venue
