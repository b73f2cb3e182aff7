-- The rows of all thirteen marts. The rates follow from the counts, so whole rows can be compared.
SELECT 'player_summary' AS mart, player_id::VARCHAR AS key_1, NULL::VARCHAR AS key_2, matches, runs, wickets,
       to_json(m) AS whole
FROM ($player_summary) m
UNION ALL SELECT 'player_career_by_format', player_id, format, matches, runs, wickets, to_json(m)
FROM ($player_career_by_format) m
UNION ALL SELECT 'player_by_season', player_id, season, matches, runs, wickets, to_json(m) FROM ($player_by_season) m
UNION ALL SELECT 'player_vs_team', player_id, opponent_team, matches, runs, wickets, to_json(m) FROM ($player_vs_team) m
UNION ALL SELECT 'player_vs_tournament', player_id, event_name, matches, runs, wickets, to_json(m)
FROM ($player_vs_tournament) m
UNION ALL SELECT 'batter_vs_bowler', batter_id, bowler_id, matches, runs, dismissals, to_json(m)
FROM ($batter_vs_bowler) m
UNION ALL SELECT 'team_summary', team, NULL, matches, runs, wickets_taken, to_json(m) FROM ($team_summary) m
UNION ALL SELECT 'team_vs_tournament', team, event_name, matches, runs, wickets_taken, to_json(m)
FROM ($team_vs_tournament) m
UNION ALL SELECT 'head_to_head_summary', team, opponent, meetings, runs_for, wickets_taken, to_json(m)
FROM ($head_to_head_summary) m
UNION ALL SELECT 'tournament_summary', event_name, NULL, matches, runs, wickets, to_json(m) FROM ($tournament_summary) m
UNION ALL SELECT 'season_summary', season, NULL, matches, runs, wickets, to_json(m) FROM ($season_summary) m
UNION ALL SELECT 'venue_summary', venue, NULL, matches, runs, wickets, to_json(m) FROM ($venue_summary) m
UNION ALL SELECT 'format_summary', format, NULL, matches, runs, wickets, to_json(m) FROM ($format_summary) m
