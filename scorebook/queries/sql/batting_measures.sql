SELECT ['format,season,event_name', 'format,season', 'format,event_name', 'format', 'season,event_name', 'season',
        'event_name', 'all'][grouping(format, season, event_name) + 1] AS grain,
       format, season, event_name, count(DISTINCT match_id) AS matches, count(*) AS innings,
       sum(l.runs)::BIGINT AS runs, sum(l.fours)::BIGINT AS fours, sum(l.sixes)::BIGINT AS sixes,
       count(*) FILTER (l.runs BETWEEN 50 AND 99) AS fifties, count(*) FILTER (l.runs >= 100) AS hundreds,
       100 * sum(l.runs) / sum(balls_faced) AS strike_rate,
       sum(l.runs) / nullif(count(*) FILTER (dismissed), 0) AS average
FROM ($batting_lines) l LEFT JOIN dim_match USING (match_id)
GROUP BY CUBE (format, season, event_name)
HAVING count(*) > 0
