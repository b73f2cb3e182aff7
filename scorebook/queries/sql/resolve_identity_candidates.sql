WITH players AS (
    SELECT player_id, trim(short_name, $space) AS listed_as, $profile_id AS own_id
    FROM dim_player QUALIFY count(*) OVER (PARTITION BY listed_as) = 1 AND listed_as <> ''
),
entries AS (
    SELECT trim(identifier, $space) AS person_uuid, $profile_id AS registry_id,
           [regexp_replace(lower(spelling), '[^a-z0-9]', '', 'g') FOR spelling IN [name, unique_name]] AS name_keys
    FROM people_registry QUALIFY source_order = min(source_order) OVER (PARTITION BY person_uuid)
),
pairs AS (
    SELECT player_id, trim(person_uuid, $space) AS person_uuid, listed_as, own_id,
           nullif(regexp_replace(lower(listed_as), '[^a-z0-9]', '', 'g'), '') AS name_key,
           count(DISTINCT match_id) AS match_count
    FROM match_people JOIN players ON listed_as = trim(short_name, $space) GROUP BY ALL
)
SELECT player_id, person_uuid, listed_as AS short_name,
       coalesce(own_id = registry_id, false) AS id_match,
       coalesce(list_contains(name_keys, name_key), false) AS name_match,
       5 * id_match::INT + name_match::INT AS score,
       CASE WHEN id_match THEN 'SAFE_ID' WHEN name_match THEN 'NAME_SUPPORT' ELSE 'REVIEW' END AS classification,
       CASE classification WHEN 'REVIEW' THEN 'MANUAL_REVIEW' ELSE 'CANDIDATE_ONLY' END AS action,
       match_count, count(*) OVER (PARTITION BY player_id) AS uuid_count, uuid_count > 1 AS multi_uuid
FROM pairs LEFT JOIN entries USING (person_uuid)
