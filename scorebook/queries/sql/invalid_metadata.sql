WITH players AS (
    SELECT player_id, career_start, career_end, trim(role, $space) AS plays_as, trim(date_of_birth, $space) AS born,
           try_cast(regexp_extract(born, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\z') AS DATE) AS birthday
    FROM dim_player
)
SELECT player_id, 'bad_birth_date' AS rule, born AS value FROM players
WHERE birthday IS NULL AND lower(born) NOT IN $missing_words
UNION ALL
SELECT player_id, 'born_after_debut', born FROM players WHERE birthday > career_start
UNION ALL
SELECT player_id, 'start_after_end', career_start::VARCHAR FROM players WHERE career_start > career_end
UNION ALL
SELECT player_id, 'unknown_role', plays_as FROM players
WHERE lower(plays_as) NOT IN $missing_words
  AND plays_as NOT IN $known_roles
