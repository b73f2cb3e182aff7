WITH compared AS (
    SELECT player_id, unnest(['country', 'date_of_birth', 'career_start', 'career_end']) AS column_name,
           nullif(unnest([country, date_of_birth, p.career_start::VARCHAR, p.career_end::VARCHAR]), '') AS old_value,
           nullif(unnest([country_final, date_of_birth_new, e.career_start::VARCHAR, e.career_end::VARCHAR]), '')
               AS new_value
    FROM dim_player p JOIN enrichment_preview e USING (player_id)
)
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased' ELSE 'altered' END AS change
FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT player_id, 'player_id', NULL, NULL, 'player_lost' FROM dim_player ANTI JOIN enrichment_preview USING (player_id)
UNION ALL
SELECT player_id, 'player_id', NULL, NULL, 'player_added' FROM enrichment_preview ANTI JOIN dim_player USING (player_id)
