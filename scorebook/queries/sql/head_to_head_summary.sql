SELECT team, opponent, count(DISTINCT match_id) AS meetings, min(match_date) AS first_date,
       max(match_date) AS last_date,
       coalesce(sum(runs_total) FILTER (batting_side = team), 0)::BIGINT AS runs_for,
       coalesce(sum(runs_total) FILTER (batting_side = opponent), 0)::BIGINT AS runs_against,
       count(*) FILTER (wicket = 1 AND batting_side = team) AS wickets_lost,
       count(*) FILTER (wicket = 1 AND batting_side = opponent) AS wickets_taken
FROM ($team_balls)
WHERE team <> opponent
GROUP BY ALL
