SELECT match_id, match_date, format, season, venue, team1, team2, event_name,
       count(DISTINCT innings_no) AS innings, count(delivery_seq) AS deliveries, count(*) FILTER (legal) AS legal_balls,
       coalesce(sum(runs_total), 0)::BIGINT AS runs, coalesce(sum(runs_extras), 0)::BIGINT AS extras,
       count(*) FILTER (wicket = 1) AS wickets, count(*) FILTER (bat = 4) AS fours, count(*) FILTER (bat = 6) AS sixes,
       6 * runs / nullif(legal_balls, 0) AS run_rate
FROM dim_match LEFT JOIN ($scored) USING (match_id)
GROUP BY match_id, match_date, format, season, venue, team1, team2, event_name
