count(*) AS matches,
len(list_distinct(list(nullif(trim(team1, $space), '')) || list(nullif(trim(team2, $space), '')))) AS teams,
min(match_date) AS first_date,
max(match_date) AS last_date,
sum(m.runs)::BIGINT AS runs,
sum(m.wickets)::BIGINT AS wickets,
sum(m.legal_balls)::BIGINT AS legal_balls,
6 * sum(m.runs) / nullif(sum(m.legal_balls), 0) AS run_rate
