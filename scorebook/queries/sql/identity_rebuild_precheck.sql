WITH split AS (
    SELECT * FROM match_people
    WHERE final_player_id IN (SELECT new_player_id FROM identity_decisions WHERE action = 'CREATE_NEW_ID')
)
SELECT 'player_rows' AS metric, count(*) AS value FROM dim_player
UNION ALL SELECT 'match_rows', count(*) FROM dim_match
UNION ALL SELECT 'delivery_rows', count(*) FROM ball_by_ball
UNION ALL SELECT 'decision_rows', count(*) FROM identity_decisions
UNION ALL SELECT 'link_rows', count(*) FROM match_people
UNION ALL SELECT 'link_matches', count(DISTINCT match_id) FROM match_people
UNION ALL SELECT 'link_uuids', count(DISTINCT person_uuid) FROM match_people
UNION ALL SELECT 'resolved_rows', count(final_player_id) FROM match_people
UNION ALL SELECT 'resolved_players', count(DISTINCT final_player_id) FROM match_people
UNION ALL SELECT 'split_rows', count(*) FROM split
UNION ALL SELECT 'split_matches', count(DISTINCT match_id) FROM split
UNION ALL SELECT 'split_ids', count(DISTINCT final_player_id) FROM split
