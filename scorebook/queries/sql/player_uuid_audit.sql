WITH audit AS (
    SELECT player_id, short_name, key_profile, count(DISTINCT person_uuid) AS uuid_count,
           count(DISTINCT match_id) AS match_count,
               string_agg(DISTINCT person_uuid, ' | ' ORDER BY person_uuid) AS uuids
    FROM dim_player LEFT JOIN match_people USING (short_name) GROUP BY ALL
)
SELECT * EXCLUDE (place), CASE uuid_count WHEN 0 THEN 'unmapped' WHEN 1 THEN 'single' ELSE 'collision' END AS status,
       CASE WHEN uuid_count > 1 AND place <= 50 THEN place::INT END AS collision_rank
FROM (SELECT *, row_number() OVER (ORDER BY uuid_count DESC, match_count DESC, player_id) AS place FROM audit)
