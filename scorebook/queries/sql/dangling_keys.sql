WITH loose AS (
    SELECT 'ball_by_ball' AS table_name, 'match_id' AS column_name, match_id::VARCHAR AS value,
           'dim_match' AS missing_from
    FROM ball_by_ball ANTI JOIN dim_match USING (match_id)
    UNION ALL
    SELECT 'match_people', 'match_id', match_id, 'dim_match' FROM match_people ANTI JOIN dim_match USING (match_id)
    UNION ALL
    SELECT 'match_people', 'final_player_id', final_player_id, 'dim_player'
    FROM match_people ANTI JOIN dim_player ON player_id = final_player_id
    UNION ALL
    SELECT 'match_people', 'person_uuid', person_uuid, 'people_registry'
    FROM match_people ANTI JOIN people_registry ON identifier = person_uuid
    UNION ALL
    SELECT 'identity_decisions', 'person_uuid', person_uuid, 'match_people'
    FROM identity_decisions ANTI JOIN match_people USING (person_uuid)
    UNION ALL
    SELECT 'identity_decisions', 'new_player_id', new_player_id, 'dim_player'
    FROM identity_decisions ANTI JOIN dim_player ON player_id = new_player_id
    UNION ALL
    SELECT 'enrichment_preview', 'player_id', player_id, 'dim_player'
    FROM enrichment_preview ANTI JOIN dim_player USING (player_id)
    UNION ALL
    SELECT 'style_feeds', 'player_id', player_id, 'dim_player' FROM style_feeds ANTI JOIN dim_player USING (player_id)
)
SELECT *, count(*) AS row_count FROM loose WHERE value IS NOT NULL GROUP BY ALL
