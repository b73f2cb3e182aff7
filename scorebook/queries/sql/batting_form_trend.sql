SELECT player_id, match_id, match_date, (row_number() OVER recent)::INT AS match_no, runs,
       (sum(runs) OVER recent)::BIGINT AS form_runs,
       form_runs / nullif(sum(dismissals) OVER recent, 0) AS form_average,
       100 * form_runs / sum(balls_faced) OVER recent AS form_strike_rate
FROM ($player_match_batting)
WINDOW recent AS (PARTITION BY player_id ORDER BY match_date NULLS LAST, match_id ROWS 4 PRECEDING)
