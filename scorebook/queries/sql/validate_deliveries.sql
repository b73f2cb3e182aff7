SELECT delivery_seq, 'repeated' AS reason, match_id FROM ball_by_ball WHERE over_no IS NOT NULL AND ball IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, innings_no, over_no, ball ORDER BY delivery_seq) > 1
UNION ALL
SELECT delivery_seq, 'missing_value', match_id FROM ball_by_ball
WHERE over_no + ball + runs_batter + runs_extras + runs_total + wicket IS NULL
   OR (trim(batting_team, $space) <> '' AND trim(batter, $space) <> '' AND trim(bowler, $space) <> '') IS NOT TRUE
UNION ALL
SELECT delivery_seq, 'runs_mismatch', match_id FROM ball_by_ball WHERE runs_total <> runs_batter + runs_extras
UNION ALL
SELECT delivery_seq, 'incomplete_wicket', match_id FROM ball_by_ball
WHERE wicket = 1 AND (trim(wicket_type, $space) <> '' AND trim(player_out, $space) <> '') IS NOT TRUE
UNION ALL
SELECT delivery_seq, 'unknown_match', match_id FROM ball_by_ball ANTI JOIN dim_match USING (match_id)
