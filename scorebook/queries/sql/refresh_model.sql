-- The statements of the marts, with the merged tables and the updated map standing for the inputs.
WITH received AS MATERIALIZED ($ingest_matches),
merged_matches AS MATERIALIZED (FROM dim_match ANTI JOIN received USING (match_id) UNION ALL BY NAME FROM received),
merged_balls AS MATERIALIZED (
    FROM ball_by_ball ANTI JOIN received USING (match_id) UNION ALL BY NAME FROM ($ingest_deliveries)
),
updated_map AS MATERIALIZED ($update_identity_map),
crosswalk AS MATERIALIZED (WITH match_people AS (FROM updated_map) FROM ($crosswalk_people))
FROM (
    WITH dim_match AS (FROM merged_matches), ball_by_ball AS (FROM merged_balls), match_people AS (FROM crosswalk),
    extras AS (WITH match_people AS (FROM updated_map) FROM ($add_bowling_extras_breakdown)),
    further AS (
        SELECT player_id, max(match_date) AS last_match_date,
               coalesce(sum(COLUMNS(['extras_conceded', 'wides_conceded', 'noballs_conceded', 'byes', 'legbyes',
                                     'penalty', 'all_extras'])), 0)::BIGINT
        FROM (FROM ($linked_lines) UNION ALL BY NAME FROM extras) GROUP BY player_id
    )
    FROM ($player_summary) JOIN further USING (player_id)
)
