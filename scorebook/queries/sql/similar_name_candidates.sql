WITH players AS (
    SELECT player_id, lower(trim(country, $space)) AS land, $profile_id AS own_id,
           regexp_replace(lower(short_name), '[^a-z0-9]', '', 'g') AS name_key
    FROM dim_player WHERE length(name_key) >= 5 AND land NOT IN ('', 'not available')
)
SELECT a.player_id AS player_id_a, b.player_id AS player_id_b, levenshtein(a.name_key, b.name_key)::INT AS distance,
       a.own_id = b.own_id AS same_profile
FROM players a JOIN players b ON a.land = b.land AND a.player_id < b.player_id
WHERE distance <= 1
