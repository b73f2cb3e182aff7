SELECT player_id, full_name AS full_name_new, role AS role_new, batting_style AS batting_style_new,
       bowling_style AS bowling_style_new, date_of_birth AS date_of_birth_new, provider AS metadata_source,
       count(source_order) OVER (PARTITION BY player_id) AS candidates
FROM (SELECT player_id, $profile_id AS own_id FROM dim_player)
LEFT JOIN provider_profiles ON own_id = $profile_id
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC NULLS LAST, source_order DESC) = 1
