SELECT delivery_seq, match_id, innings_no, batter,
       (row_number() OVER innings)::INT AS innings_seq,
       CASE WHEN batter IS NOT NULL THEN sum(bat) OVER striker END::BIGINT AS cum_runs,
       CASE WHEN batter IS NOT NULL THEN sum(faced::INT) OVER striker END::BIGINT AS cum_balls
FROM ($scored)
WINDOW innings AS (PARTITION BY match_id, innings_no ORDER BY over_no NULLS LAST, ball NULLS LAST, delivery_seq),
       striker AS (PARTITION BY match_id, innings_no, batter ORDER BY over_no NULLS LAST, ball NULLS LAST, delivery_seq)
