SELECT team, (row_number() OVER (PARTITION BY team ORDER BY match_date DESC NULLS LAST, match_id DESC))::INT AS rank,
       match_id, match_date, format, venue, opponent,
       coalesce(sum(runs_total) FILTER (batting_side = team), 0)::BIGINT AS runs_for,
       count(*) FILTER (wicket = 1 AND batting_side = team) AS wickets_lost,
       coalesce(sum(runs_total) FILTER (batting_side <> team), 0)::BIGINT AS runs_against,
       count(*) FILTER (wicket = 1 AND batting_side <> team) AS wickets_taken
FROM ($team_balls)
GROUP BY team, match_id, match_date, format, venue, opponent
QUALIFY rank <= 5
