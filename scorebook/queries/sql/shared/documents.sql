-- The latest well-formed document of each match.
SELECT match_id, file_no, doc, count(*) OVER (PARTITION BY match_id) AS versions
FROM (
    SELECT try_cast(replace(file_name, '.json', '') AS BIGINT) AS match_id, file_no, modified_at,
           CASE WHEN json_valid(body) THEN body END::JSON AS doc
    FROM landing_files WHERE regexp_full_match(file_name, '[0-9]{1,18}\.json')
)
WHERE json_type(doc) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY modified_at DESC, file_no DESC) = 1
