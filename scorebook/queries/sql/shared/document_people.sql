SELECT match_id, entry.key AS name, nullif(trim(entry.value, $space), '') AS person_uuid
FROM (
    SELECT match_id,
           unnest(map_entries(json_transform(doc -> '/info/registry/people', '"MAP(VARCHAR, VARCHAR)"'))) AS entry
    FROM ($documents)
)
