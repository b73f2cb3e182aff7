-- Two full builds of the marts, before and after the documents and the decisions.
WITH received AS MATERIALIZED ($ingest_matches),
merged_matches AS MATERIALIZED (FROM dim_match ANTI JOIN received USING (match_id) UNION ALL BY NAME FROM received),
merged_balls AS MATERIALIZED (
    FROM ball_by_ball ANTI JOIN received USING (match_id) UNION ALL BY NAME FROM ($ingest_deliveries)
),
updated_map AS MATERIALIZED ($update_identity_map),
earlier AS MATERIALIZED ($mart_rows),
later AS MATERIALIZED (
    WITH dim_match AS (FROM merged_matches), ball_by_ball AS (FROM merged_balls), match_people AS (FROM updated_map)
    FROM ($mart_rows)
)
SELECT coalesce(l.mart, e.mart) AS mart, coalesce(l.key_1, e.key_1) AS key_1, coalesce(l.key_2, e.key_2) AS key_2,
       CASE WHEN e.mart IS NULL THEN 'insert' WHEN l.mart IS NULL THEN 'delete' ELSE 'update' END AS action,
       coalesce(l.matches, 0) AS matches, coalesce(l.runs, 0) AS runs, coalesce(l.wickets, 0) AS wickets,
       coalesce(l.matches, 0) - coalesce(e.matches, 0) AS matches_change,
       coalesce(l.runs, 0) - coalesce(e.runs, 0) AS runs_change,
       coalesce(l.wickets, 0) - coalesce(e.wickets, 0) AS wickets_change
FROM earlier e FULL JOIN later l
    ON e.mart = l.mart AND e.key_1 IS NOT DISTINCT FROM l.key_1 AND e.key_2 IS NOT DISTINCT FROM l.key_2
WHERE e.whole IS DISTINCT FROM l.whole
