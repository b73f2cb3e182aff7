WITH listed AS (
    SELECT * FROM (SELECT match_id, trim(COLUMNS(['short_name', 'person_uuid']), $space) FROM match_people)
    WHERE short_name <> '' AND person_uuid <> ''
)
SELECT match_id, short_name, count(DISTINCT person_uuid) AS uuid_count,
       string_agg(DISTINCT person_uuid, ' | ' ORDER BY person_uuid) AS uuids,
       (SELECT count(DISTINCT person_uuid) FROM listed everywhere WHERE everywhere.short_name = here.short_name)
           AS uuids_for_name
FROM listed here
GROUP BY match_id, short_name
HAVING uuid_count > 1
