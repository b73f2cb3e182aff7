count(DISTINCT match_id) AS matches,
coalesce(sum(l.runs), 0)::BIGINT AS runs,
coalesce(sum(l.balls_faced), 0)::BIGINT AS balls_faced,
count(*) FILTER (dismissed) AS dismissals,
coalesce(sum(l.legal_balls), 0)::BIGINT AS legal_balls,
coalesce(sum(l.runs_conceded), 0)::BIGINT AS runs_conceded,
coalesce(sum(l.wickets), 0)::BIGINT AS wickets,
sum(l.runs) / nullif(count(*) FILTER (dismissed), 0) AS batting_average,
100 * sum(l.runs) / nullif(sum(l.balls_faced), 0) AS strike_rate,
sum(l.runs_conceded) / nullif(sum(l.wickets), 0) AS bowling_average,
6 * sum(l.runs_conceded) / nullif(sum(l.legal_balls), 0) AS economy
