SELECT * FROM (($fact_batting) UNION ALL BY NAME ($fact_bowling)) WHERE player_id IS NOT NULL
