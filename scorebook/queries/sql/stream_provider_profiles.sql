WITH fetches AS (
    SELECT $profile_id AS key_profile, fetched_at,
           row_number() OVER (ORDER BY fetched_at NULLS FIRST, source_order) AS recency,
           trim(COLUMNS(['full_name', 'role', 'batting_style', 'bowling_style', 'date_of_birth']), $space)
    FROM provider_profiles
)
SELECT key_profile,
       arg_max(full_name, recency) FILTER (lower(full_name) NOT IN $missing_words) AS full_name,
       arg_max(role, recency) FILTER (lower(role) NOT IN $missing_words) AS role,
       arg_max(batting_style, recency) FILTER (lower(batting_style) NOT IN $missing_words) AS batting_style,
       arg_max(bowling_style, recency) FILTER (lower(bowling_style) NOT IN $missing_words) AS bowling_style,
       arg_max(date_of_birth, recency) FILTER (lower(date_of_birth) NOT IN $missing_words) AS date_of_birth,
       count(*) AS fetches, max(fetched_at) AS last_fetched_at
FROM fetches
WHERE key_profile IS NOT NULL
GROUP BY key_profile
