WITH moves AS (
    SELECT *, coalesce(canonical_id, split_id) AS decided_id, coalesce(decided_id, final_player_id) AS new_id
    FROM match_people LEFT JOIN ($decided_ids) USING (person_uuid)
),
added AS (
    SELECT decided_id AS player_id FROM moves WHERE decided_id IS NOT NULL EXCEPT SELECT player_id FROM dim_player
),
retired AS (
    SELECT final_player_id AS player_id, min(new_id) AS merged_into FROM moves m
    WHERE NOT EXISTS (FROM moves WHERE new_id = m.final_player_id)
    GROUP BY ALL HAVING bool_and(canonical_id IS NOT NULL) AND count(DISTINCT new_id) = 1
),
own AS (
    UNPIVOT (SELECT player_id, COLUMNS(* EXCLUDE player_id)::VARCHAR FROM dim_player) ON COLUMNS(* EXCLUDE player_id)
),
offers AS (
    SELECT player_id, name, value, 0 AS tier, 0 AS turn FROM own
    UNION ALL SELECT merged_into, name, value, 1, player_id FROM own JOIN retired USING (player_id)
    UNION ALL SELECT player_id, 'short_name', trim(short_name, $space), 2, 0 FROM moves JOIN added ON new_id = player_id
    UNION ALL SELECT player_id, 'key_profile', key_profile, 2, source_order
    FROM moves JOIN added ON new_id = player_id JOIN people_registry ON trim(identifier, $space) = person_uuid
),
chosen AS (
    SELECT player_id, name, first(value ORDER BY is_unusable, tier, turn, value) AS value
    FROM (SELECT *, lower(trim(value, $space)) IN $missing_words AS is_unusable FROM offers)
    WHERE NOT is_unusable OR tier = 0
    GROUP BY ALL
)
SELECT player_id, v['display_name'] AS display_name, v['full_name'] AS full_name, v['short_name'] AS short_name,
       v['country'] AS country, v['role'] AS role, v['batting_style'] AS batting_style,
       v['bowling_style'] AS bowling_style, v['date_of_birth'] AS date_of_birth,
       v['career_start']::DATE AS career_start, v['career_end']::DATE AS career_end, v['photo_url'] AS photo_url,
       v['key_profile'] AS key_profile, v['photo_source'] AS photo_source, v['key_alt'] AS key_alt,
       CASE WHEN is_added THEN 'added' WHEN merged_into IS NULL THEN 'kept' ELSE 'retired' END AS status, merged_into
FROM (SELECT player_id, false AS is_added FROM dim_player UNION ALL SELECT player_id, true FROM added)
LEFT JOIN retired USING (player_id)
LEFT JOIN (SELECT player_id, map_from_entries(list((name, value))) AS v FROM chosen GROUP BY ALL) USING (player_id)
