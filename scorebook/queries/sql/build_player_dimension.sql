WITH unknown AS (
    SELECT trim(unnest([batter, non_striker, bowler, player_out]), $space) AS short_name FROM ball_by_ball
    EXCEPT
    SELECT trim(short_name, $space) FROM dim_player
)
SELECT player_id, short_name, false AS is_new FROM dim_player
UNION ALL
SELECT (SELECT coalesce(max(player_id), 0) FROM dim_player) + row_number() OVER (ORDER BY short_name), short_name, true
FROM unknown WHERE short_name <> ''
