WITH landed AS MATERIALIZED ($build_match_uuid_map),
linked AS (
    SELECT match_id, short_name, person_uuid, coalesce(by_uuid, by_name) AS id,
           if(by_uuid IS NULL, 'name', 'uuid') AS link
    FROM (
        SELECT *,
               (SELECT min(final_player_id) FROM match_people p WHERE p.person_uuid = landed.person_uuid
                HAVING count(DISTINCT final_player_id) = 1) AS by_uuid,
               (SELECT min(player_id) FROM dim_player p WHERE p.short_name = landed.short_name
                HAVING count(*) = 1) AS by_name
        FROM landed
    )
    UNION ALL
    SELECT match_id, short_name, person_uuid, final_player_id, 'stored'
    FROM match_people ANTI JOIN landed USING (match_id)
)
SELECT DISTINCT match_id, short_name, person_uuid, coalesce(canonical_id, split_id, id) AS final_player_id,
       CASE WHEN coalesce(canonical_id, split_id) IS NOT NULL THEN 'decision' WHEN id IS NULL THEN 'unresolved'
            ELSE link END AS basis
FROM linked LEFT JOIN ($decided_ids) USING (person_uuid)
