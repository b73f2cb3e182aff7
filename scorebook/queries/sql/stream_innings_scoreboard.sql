WITH counted AS (
    SELECT * FROM ($scored) WHERE over_no IS NOT NULL AND ball IS NOT NULL
    QUALIFY delivery_seq = min(delivery_seq) OVER (PARTITION BY match_id, innings_no, over_no, ball)
)
SELECT match_id, innings_no, count(*) AS deliveries, coalesce(sum(runs_total), 0)::BIGINT AS runs,
       count(*) FILTER (wicket = 1) AS wickets, count(*) FILTER (legal) AS legal_balls,
       last(over_no ORDER BY over_no, ball) AS last_over, last(ball ORDER BY over_no, ball) AS last_ball,
       last(batter ORDER BY over_no, ball) AS last_batter
FROM counted
GROUP BY ALL
