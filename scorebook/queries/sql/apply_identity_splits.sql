SELECT DISTINCT match_id, short_name, person_uuid, p.final_player_id AS old_player_id,
       coalesce(split_id, p.final_player_id) AS final_player_id,
       split_id IS NOT NULL AND split_id IS DISTINCT FROM p.final_player_id AS changed
FROM match_people p LEFT JOIN ($decided_ids) USING (person_uuid)
