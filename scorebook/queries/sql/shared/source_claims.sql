-- What each provider's latest profile says about a player, and under a null source what the dimension says.
WITH sources AS (
    SELECT player_id, NULL::VARCHAR AS source, full_name, role, batting_style, bowling_style, date_of_birth
    FROM dim_player
    UNION ALL
    SELECT player_id, provider, full_name, role, batting_style, bowling_style, date_of_birth
    FROM (SELECT player_id, $profile_id AS own_id FROM dim_player) JOIN provider_profiles ON own_id = $profile_id
    QUALIFY row_number() OVER (PARTITION BY player_id, provider ORDER BY fetched_at DESC NULLS LAST,
        source_order DESC) = 1
)
SELECT player_id, attribute, source, lower(trim(regexp_replace(text, '[' || $space || ']+', ' ', 'g'))) AS claim
FROM sources UNPIVOT (text FOR attribute IN (full_name, role, batting_style, bowling_style, date_of_birth))
WHERE claim NOT IN $missing_words
