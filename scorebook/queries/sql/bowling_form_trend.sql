SELECT player_id, match_id, match_date, (row_number() OVER recent)::INT AS match_no, legal_balls, runs_conceded,
       wickets,
       (sum(wickets) OVER recent)::BIGINT AS form_wickets,
       6 * sum(runs_conceded) OVER recent / nullif(sum(legal_balls) OVER recent, 0) AS form_economy,
       sum(runs_conceded) OVER recent / nullif(form_wickets, 0) AS form_average
FROM ($player_match_bowling) LEFT JOIN dim_match USING (match_id)
WINDOW recent AS (PARTITION BY player_id ORDER BY match_date NULLS LAST, match_id ROWS 4 PRECEDING)
