SELECT match_id, innings_no, batting_team, batter, coalesce(sum(runs_batter), 0)::BIGINT AS runs,
       count(*) AS balls_faced, count(*) FILTER (runs_batter = 4) AS fours, count(*) FILTER (runs_batter = 6) AS sixes,
       round_even(100 * runs / balls_faced * 100, 0) / 100 AS strike_rate
FROM ball_by_ball
GROUP BY match_id, innings_no, batting_team, batter
