WITH keyed AS (
    SELECT 'ball_by_ball' AS table_name, match_id || '|' || innings_no || '|' || over_no || '|' || ball AS key_text,
           to_json(content) AS content
    FROM (SELECT * EXCLUDE (delivery_seq) FROM ball_by_ball) content
    UNION ALL
    SELECT 'match_people', match_id || '|' || short_name, to_json(content) FROM match_people content
    UNION ALL
    SELECT 'people_registry', identifier, to_json(content)
    FROM (SELECT * EXCLUDE (source_order) FROM people_registry) content
    UNION ALL
    SELECT 'identity_decisions', person_uuid, to_json(content)
    FROM (SELECT * EXCLUDE (source_order) FROM identity_decisions) content
    UNION ALL
    SELECT 'style_feeds', player_id || '|' || feed, to_json(content)
    FROM (SELECT * EXCLUDE (source_order) FROM style_feeds) content
)
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT content::VARCHAR) AS variants
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
