WITH enrichment_preview AS MATERIALIZED ($build_metadata_preview)
SELECT player_id, full_name, role, batting_style, bowling_style, date_of_birth, career_start, career_end,
       metadata_source, fields_filled, dob_status
FROM ($apply_profile_enrichment) JOIN ($apply_birth_date_enrichment) USING (player_id)
JOIN ($build_career_span) USING (player_id) JOIN enrichment_preview USING (player_id)
