SELECT (SELECT count(*) FROM dim_player) AS players,
       (SELECT count(*) FROM dim_match) AS matches,
       (SELECT count(DISTINCT nullif(trim(team, $space), ''))
           FROM (SELECT unnest([team1, team2]) AS team FROM dim_match))
           AS teams,
       (SELECT count(DISTINCT event_name) FROM dim_match) AS tournaments,
       (SELECT count(DISTINCT venue) FROM dim_match) AS venues,
       (SELECT min(match_date) FROM dim_match) AS first_date,
       (SELECT max(match_date) FROM dim_match) AS last_date,
       count(*) AS deliveries, coalesce(sum(runs_total), 0)::BIGINT AS runs, count(*) FILTER (wicket = 1) AS wickets,
       count(*) FILTER (runs_batter = 4) AS fours, count(*) FILTER (runs_batter = 6) AS sixes
FROM ball_by_ball
