$enrichment_passes,
versions AS (
    SELECT 1 AS version, * FROM dim_player UNION ALL SELECT 2, * FROM after_country
    UNION ALL SELECT 3, * FROM after_profile UNION ALL SELECT 4, * FROM after_birth_date
    UNION ALL SELECT 5, * FROM after_role UNION ALL SELECT 6, * FROM after_style
),
cells AS (
    FROM (SELECT version, player_id, COLUMNS(* EXCLUDE (version, player_id))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (version, player_id))))
)
SELECT later.version, ['country_career', 'profile', 'birth_date', 'role', 'bowling_style'][earlier.version] AS step,
       player_id, column_name, earlier.text AS old_value, later.text AS new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased' ELSE 'altered' END AS change
FROM cells earlier JOIN cells later USING (player_id, column_name)
WHERE later.version = earlier.version + 1 AND earlier.text IS DISTINCT FROM later.text
