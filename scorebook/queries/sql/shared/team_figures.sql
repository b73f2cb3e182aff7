count(DISTINCT match_id) AS matches,
coalesce(sum(runs_total) FILTER (batting_side = team), 0)::BIGINT AS runs,
count(*) FILTER (batting_side = team) AS balls_faced,
count(*) FILTER (batting_side <> team AND wicket = 1) AS wickets_taken,
coalesce(sum(runs_total) FILTER (batting_side <> team), 0)::BIGINT AS runs_conceded,
count(*) FILTER (batting_side <> team AND legal) AS legal_balls,
100 * runs / nullif(balls_faced, 0) AS strike_rate,
6 * runs_conceded / nullif(legal_balls, 0) AS economy
