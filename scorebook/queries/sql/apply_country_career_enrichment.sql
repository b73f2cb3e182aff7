SELECT p.* REPLACE (e.country_final AS country, e.career_start AS career_start, e.career_end AS career_end)
FROM dim_player p LEFT JOIN enrichment_preview e ON e.player_id = p.player_id
