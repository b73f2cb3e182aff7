WITH used AS (
    SELECT trim(regexp_replace(replace(lower(name), '&', 'and'), '[^a-z0-9]+', ' ', 'g')) AS used_key
    FROM (SELECT unnest([team1, team2]) AS name FROM dim_match UNION SELECT target FROM name_lookups
          WHERE kind = 'team_alias')
)
SELECT logo_key, file_name, count(*) OVER (PARTITION BY logo_key) AS files, mime, data_uri,
       NOT EXISTS (FROM used WHERE used_key = logo_key) AS orphan
FROM ($pictures)
WHERE folder = 'team_logos' AND suffix IN ('png', 'jpg', 'jpeg', 'webp', 'gif', 'svg')
QUALIFY file_name = min(file_name) OVER (PARTITION BY logo_key)
