WITH headings (table_name, column_count, has_id, has_runs, has_wickets) AS (
    VALUES ('dim_player', 15, true, false, false), ('dim_match', 10, false, false, false),
           ('match_people_resolved', 6, true, false, false),
           ('fact_batting', 15, true, true, false), ('fact_bowling', 14, true, false, true),
           ('player_match_batting', 15, true, true, false), ('player_match_bowling', 11, true, false, true),
           ('player_summary', 16, true, true, true), ('player_by_season', 13, true, true, true),
           ('player_career_by_format', 13, true, true, true), ('player_vs_team', 13, true, true, true),
           ('player_vs_format', NULL, false, false, false)
),
stored (name, id, scored, taken) AS (
    SELECT 'player_summary', player_id, runs, wickets FROM ($player_summary)
    UNION ALL SELECT 'player_by_season', player_id, runs, wickets FROM ($player_by_season)
    UNION ALL SELECT 'player_career_by_format', player_id, runs, wickets FROM ($player_career_by_format)
    UNION ALL SELECT 'player_vs_team', player_id, runs, wickets FROM ($player_vs_team)
    UNION ALL SELECT 'fact_batting', player_id, runs, NULL FROM ($fact_batting)
    UNION ALL SELECT 'player_match_batting', player_id, runs, NULL FROM ($player_match_batting)
    UNION ALL SELECT 'fact_bowling', player_id, NULL, wickets FROM ($fact_bowling)
    UNION ALL SELECT 'player_match_bowling', player_id, NULL, wickets FROM ($player_match_bowling)
    UNION ALL SELECT 'match_people_resolved', final_player_id, NULL, NULL FROM ($apply_identity_splits)
    UNION ALL SELECT 'dim_player', player_id, NULL, NULL FROM dim_player
    UNION ALL SELECT 'dim_match', NULL, NULL, NULL FROM dim_match
),
judged AS (
    SELECT *, id NOT IN (SELECT player_id FROM dim_player) AND id IS NOT NULL AS is_unknown,
           id IN (SELECT new_player_id FROM identity_decisions WHERE action = 'CREATE_NEW_ID') AS is_split
    FROM stored
)
SELECT table_name, column_count IS NOT NULL AS present, if(present, count(name), NULL) AS row_count, column_count,
       if(has_id, count(DISTINCT id), NULL) AS players, if(has_id, count(name) - count(id), NULL) AS unlinked_rows,
       if(has_id, count(*) FILTER (is_unknown), NULL) AS unknown_rows,
       if(has_id, count(*) FILTER (is_split), NULL) AS split_rows,
       if(has_runs, coalesce(sum(scored) FILTER (id IS NOT NULL), 0), NULL)::BIGINT AS runs,
       if(has_wickets, coalesce(sum(taken) FILTER (id IS NOT NULL), 0), NULL)::BIGINT AS wickets
FROM headings LEFT JOIN judged ON name = table_name
GROUP BY table_name, column_count, has_id, has_runs, has_wickets
