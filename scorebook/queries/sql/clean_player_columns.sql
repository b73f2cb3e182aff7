SELECT player_id, $profile_id AS key_profile,
       nullif(regexp_replace(lower(short_name), '[^a-z0-9]', '', 'g'), '') AS name_key,
       nullif(trim(regexp_replace(short_name, '[' || $space || ']+\([0-9]+\)\z', ''), $space), '') AS fact_name,
       nullif(trim(regexp_replace(replace(lower(country), '&', 'and'), '[^a-z0-9]+', ' ', 'g')), '') AS country_key,
       CASE WHEN lower(trim(role, $space)) NOT IN ('', 'not available', 'nan', 'none', 'null')
            THEN trim(role, $space) END AS role,
       CASE WHEN lower(spelling) NOT IN ('', 'not available', 'nan') THEN coalesce(target, spelling) END
           AS bowling_style,
       try_cast(regexp_extract(trim(date_of_birth, $space), '^[0-9]{4}-[0-9]{2}-[0-9]{2}\z') AS DATE) AS date_of_birth
FROM (SELECT *, trim(regexp_replace(bowling_style, '[' || $space || ']+', ' ', 'g')) AS spelling FROM dim_player)
LEFT JOIN name_lookups ON kind = 'bowling_style' AND term = lower(spelling)
