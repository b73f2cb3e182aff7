WITH unique_players AS (SELECT * FROM dim_player QUALIFY count(*) OVER (PARTITION BY short_name) = 1),
entries AS (SELECT * FROM people_registry QUALIFY source_order = min(source_order) OVER (PARTITION BY identifier))
SELECT DISTINCT player_id, short_name, display_name, full_name, p.key_profile AS production_key, match_id, person_uuid,
       name AS registry_name, unique_name AS registry_unique_name, e.key_profile AS registry_key
FROM match_people JOIN unique_players p USING (short_name) LEFT JOIN entries e ON identifier = person_uuid
QUALIFY count(DISTINCT person_uuid) OVER (PARTITION BY player_id) > 1
