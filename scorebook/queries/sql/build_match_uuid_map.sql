SELECT *, (SELECT count(*) FROM dim_player p WHERE p.short_name = listed.short_name) AS linked_players
FROM (SELECT DISTINCT match_id, trim(name, $space) AS short_name, person_uuid FROM ($document_people)) listed
WHERE short_name <> '' AND person_uuid IS NOT NULL
