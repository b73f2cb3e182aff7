WITH teams AS (
    SELECT DISTINCT trim(name, $space) AS team FROM (SELECT unnest([team1, team2]) AS name FROM dim_match)
    WHERE name IS NOT NULL
),
logos AS ($logo_file_index),
flags AS (SELECT * FROM ($pictures) WHERE folder = 'flags'),
options AS (
    SELECT team, 1 AS priority, 'LOCAL_TEAM_LOGO' AS logo_type, file_name, data_uri FROM teams
    JOIN logos ON logo_key = trim(regexp_replace(replace(lower(team), '&', 'and'), '[^a-z0-9]+', ' ', 'g'))
    UNION ALL
    SELECT term, 2, 'LOCAL_ALIAS_LOGO', file_name, data_uri FROM name_lookups
    LEFT JOIN logos ON logo_key = trim(regexp_replace(replace(lower(target), '&', 'and'), '[^a-z0-9]+', ' ', 'g'))
    WHERE kind = 'team_alias'
    UNION ALL
    SELECT term, 3, 'CUSTOM', file_name, data_uri FROM name_lookups
    LEFT JOIN flags ON file_name = target WHERE kind = 'custom_image'
    UNION ALL
    SELECT term, 4, 'INTERNATIONAL_FLAG', file_name, data_uri FROM name_lookups
    LEFT JOIN flags ON file_name = target || '.png' WHERE kind = 'national_team'
    UNION ALL
    SELECT team, 5, 'DOMESTIC_OR_FRANCHISE', NULL, NULL FROM teams
)
SELECT team, CASE WHEN file_name IS NOT NULL OR priority = 5 THEN logo_type END AS logo_type,
       file_name AS source_name, data_uri AS logo_data,
       CASE WHEN file_name IS NOT NULL THEN 'OK' WHEN priority IN (3, 4) THEN 'ASSET_MISSING'
           ELSE 'LOGO_PENDING' END AS status
FROM teams JOIN options USING (team)
QUALIFY priority = min(priority) OVER (PARTITION BY team)
