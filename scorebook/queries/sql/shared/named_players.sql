-- Every batter, non-striker and bowler of a delivery whose long name belongs to one player.
WITH names AS (
    SELECT regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS name_key, min(player_id) AS player_id
    FROM (SELECT player_id, unnest([full_name, display_name]) AS name FROM dim_player)
    GROUP BY ALL HAVING count(DISTINCT player_id) = 1
)
SELECT match_id, innings_no, over_no, ball, delivery_seq, part, player_id
FROM (SELECT *, unnest([batter, non_striker, bowler]) AS name, unnest([1, 2, 3]) AS part FROM ball_by_ball)
JOIN names ON name_key = regexp_replace(lower(name), '[^a-z0-9]', '', 'g')
WHERE name_key <> ''
