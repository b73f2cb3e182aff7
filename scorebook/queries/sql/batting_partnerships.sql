WITH placed AS (
    SELECT *, row_number() OVER playing AS place,
           (1 + count(*) FILTER (wicket = 1) OVER (playing ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INT
               AS partnership_no
    FROM ($first_copies)
    WINDOW playing AS (PARTITION BY match_id, innings_no ORDER BY over_no NULLS LAST, ball NULLS LAST, delivery_seq)
),
batters AS (
    SELECT match_id, innings_no, partnership_no,
           arg_min(least(batter, non_striker), place) AS batter_a,
           arg_min(greatest(batter, non_striker), place) AS batter_b
    FROM placed WHERE batter IS NOT NULL AND non_striker IS NOT NULL GROUP BY ALL
)
SELECT match_id, innings_no, partnership_no, batter_a, batter_b, coalesce(sum(runs_total), 0)::BIGINT AS runs,
       coalesce(sum(bat) FILTER (batter = batter_a), 0)::BIGINT AS runs_a,
       coalesce(sum(bat) FILTER (batter = batter_b), 0)::BIGINT AS runs_b, count(*) FILTER (legal) AS legal_balls,
       (sum(runs) OVER (PARTITION BY match_id, innings_no ORDER BY partnership_no))::BIGINT AS team_score,
       count(*) FILTER (wicket = 1) = 0 AS unbroken, min(player_out) FILTER (wicket = 1) AS player_out
FROM placed LEFT JOIN batters USING (match_id, innings_no, partnership_no)
GROUP BY match_id, innings_no, partnership_no, batter_a, batter_b
