WITH dated AS (SELECT * REPLACE ($profile_id AS key_profile) FROM provider_profiles WHERE fetched_at IS NOT NULL),
moments AS MATERIALIZED (
    SELECT *, (row_number() OVER ())::VARCHAR AS moment
    FROM (SELECT DISTINCT key_profile AS own_id, fetched_at AS valid_from FROM dated)
),
-- Each moment stands for a key of its own, which has all that was fetched up to then.
so_far AS MATERIALIZED (
    SELECT dated.* REPLACE (moment AS key_profile)
    FROM moments JOIN dated ON own_id = key_profile AND fetched_at <= valid_from
),
profiles AS (
    SELECT *, [full_name, role, batting_style, bowling_style, date_of_birth] AS profile
    FROM (WITH provider_profiles AS (FROM so_far) FROM ($stream_provider_profiles)) JOIN moments ON key_profile = moment
    QUALIFY profile IS DISTINCT FROM
        coalesce(lag(profile) OVER (PARTITION BY own_id ORDER BY valid_from), [NULL, NULL, NULL, NULL, NULL])
),
versions AS (
    SELECT own_id, (row_number() OVER in_turn)::INT AS version_no,
           valid_from, lead(valid_from) OVER in_turn AS valid_to,
           full_name, role, batting_style, bowling_style, date_of_birth
    FROM profiles WINDOW in_turn AS (PARTITION BY own_id ORDER BY valid_from)
),
received AS MATERIALIZED ($ingest_matches)
SELECT match_id, player_id, match_date, versions.* EXCLUDE own_id
FROM (SELECT DISTINCT match_id, final_player_id AS player_id FROM ($update_identity_map) WHERE player_id IS NOT NULL)
LEFT JOIN (FROM dim_match ANTI JOIN received USING (match_id) UNION ALL BY NAME FROM received) USING (match_id)
LEFT JOIN (SELECT player_id, $profile_id AS player_key FROM dim_player) USING (player_id)
LEFT JOIN versions ON own_id = player_key AND epoch(valid_from) <= epoch(match_date)
    AND (valid_to IS NULL OR epoch(valid_to) > epoch(match_date))
