SELECT match_id, trim(regexp_replace(short_name, '[' || $space || ']+\([0-9]+\)\z', ''), $space) AS fact_name,
       min(coalesce(canonical_id, final_player_id)) AS player_id
FROM match_people LEFT JOIN ($decided_ids) USING (person_uuid)
WHERE final_player_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT coalesce(canonical_id, final_player_id)) = 1
