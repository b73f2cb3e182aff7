SELECT person_uuid, final_player_id AS player_id,
       min(final_player_id) OVER (PARTITION BY person_uuid) AS canonical_player_id,
       count(DISTINCT match_id) AS match_count
FROM match_people
WHERE final_player_id IS NOT NULL
GROUP BY person_uuid, final_player_id
QUALIFY count(*) OVER (PARTITION BY person_uuid) > 1
