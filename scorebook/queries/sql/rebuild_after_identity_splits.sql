WITH states AS (
    SELECT false AS decided, match_id, short_name, final_player_id AS id FROM match_people
    UNION ALL
    SELECT true, match_id, short_name, coalesce(canonical_id, split_id, final_player_id)
    FROM match_people LEFT JOIN ($decided_ids) USING (person_uuid)
),
links AS (SELECT decided, match_id, short_name, min(id) AS player_id FROM states
    GROUP BY ALL HAVING count(DISTINCT id) = 1),
play AS (
    SELECT match_id, batter AS short_name, runs_batter, false AS bowling FROM ball_by_ball
    UNION ALL
    SELECT match_id, bowler, 0, true FROM ball_by_ball
)
SELECT player_id,
       count(DISTINCT match_id) FILTER (NOT decided) AS matches_before,
       count(DISTINCT match_id) FILTER (decided) AS matches_after,
       coalesce(sum(runs_batter) FILTER (NOT decided), 0)::BIGINT AS runs_before,
       coalesce(sum(runs_batter) FILTER (decided), 0)::BIGINT AS runs_after,
       count(*) FILTER (bowling AND NOT decided) AS balls_before,
       count(*) FILTER (bowling AND decided) AS balls_after
FROM play JOIN links USING (match_id, short_name)
GROUP BY player_id
HAVING matches_before <> matches_after OR runs_before <> runs_after OR balls_before <> balls_after
