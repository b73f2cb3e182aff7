SELECT column_name, player_id, value, count(*) OVER holders AS players, min(player_id) OVER holders AS first_player_id
FROM (
    SELECT player_id, regexp_replace(trim(COLUMNS(['key_profile', 'key_alt']), $space), '\.0\z', ''),
           trim(COLUMNS(['photo_url', 'short_name', 'full_name']), $space)
    FROM dim_player
) UNPIVOT (value FOR column_name IN (key_profile, key_alt, photo_url, short_name, full_name))
WHERE lower(value) NOT IN $missing_words
WINDOW holders AS (PARTITION BY column_name, value)
QUALIFY players > 1
