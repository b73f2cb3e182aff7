WITH documents AS ($ingest_matches),
stored AS (SELECT match_id FROM dim_match UNION SELECT match_id FROM ball_by_ball),
actions AS (
    SELECT match_id, CASE WHEN match_id IN (FROM stored) THEN 'replaced' ELSE 'inserted' END AS action, venue
    FROM documents
    UNION ALL
    SELECT match_id, 'kept', venue FROM stored LEFT JOIN dim_match USING (match_id) ANTI JOIN documents USING (match_id)
),
balls AS (
    SELECT match_id, runs_total, wicket FROM ($ingest_deliveries)
    UNION ALL
    SELECT match_id, runs_total, wicket FROM ball_by_ball ANTI JOIN documents USING (match_id)
)
SELECT actions.*, count(balls.match_id) AS deliveries, coalesce(sum(runs_total), 0)::BIGINT AS runs,
       count(*) FILTER (wicket = 1) AS wickets
FROM actions LEFT JOIN balls ON balls.match_id = actions.match_id
GROUP BY ALL
