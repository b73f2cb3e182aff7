WITH proposals AS (
    SELECT player_id, proposed, confidence FROM ($role_rules) JOIN dim_player USING (player_id)
    WHERE coalesce(lower(trim(role, $space)), '') IN ('', 'not available', 'nan', 'none', 'null')
)
SELECT player_id, p.role AS old_role, coalesce(proposed, p.role) AS role, confidence, proposed IS NOT NULL AS applied
FROM dim_player p LEFT JOIN proposals USING (player_id)
