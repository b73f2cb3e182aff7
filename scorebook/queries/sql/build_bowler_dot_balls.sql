SELECT match_id, bowler, count(*) FILTER (bat = 0 AND ext = 0) AS dot_balls FROM ($scored) GROUP BY ALL
