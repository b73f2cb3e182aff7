WITH RECURSIVE links AS (
    SELECT 'p' || final_player_id AS one, 'u' || nullif(trim(person_uuid, $space), '') AS other FROM match_people
    UNION SELECT 'p' || player_id, 'k' || $profile_id FROM dim_player
    UNION SELECT 'u' || nullif(trim(identifier, $space), ''), 'k' || $profile_id FROM people_registry
),
edges AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reached(player_id, node) AS (
    SELECT player_id, 'p' || player_id FROM dim_player
    UNION
    SELECT player_id, other FROM reached JOIN edges ON one = node WHERE other IS NOT NULL
)
SELECT reached.player_id, min(member.player_id) AS cluster_id, count(member.player_id) AS cluster_players,
       count(*) FILTER (node LIKE 'u%') AS cluster_uuids, cluster_players > 1 OR cluster_uuids > 1 AS needs_review
FROM reached LEFT JOIN dim_player member ON node = 'p' || member.player_id
GROUP BY reached.player_id
