WITH all_lines AS MATERIALIZED ($team_lines),
selected AS (
    SELECT m.match_id AS page, 'match' AS kind, l.* FROM dim_match m LEFT JOIN all_lines l ON l.match_id = m.match_id
    UNION ALL
    SELECT m.match_id, 'tournament', l.*
    FROM dim_match m LEFT JOIN all_lines l ON l.event_name = m.event_name AND l.season = m.season
    UNION ALL
    SELECT m.match_id, 'teams', l.*
    FROM (SELECT DISTINCT match_id, format, unnest([team1, team2]) AS team FROM dim_match) m
    LEFT JOIN all_lines l ON l.format = m.format AND l.team = m.team
    UNION ALL
    SELECT m.match_id, 'players', l.*
    FROM (SELECT DISTINCT match_id, format, final_player_id FROM dim_match LEFT JOIN match_people USING (match_id)) m
    LEFT JOIN all_lines l ON l.format = m.format AND l.player_id = m.final_player_id
)
SELECT page AS match_id, kind, matches, runs, fours, sixes, fifties, hundreds, wickets, four_wickets, five_wickets,
       batting_average, strike_rate, bowling_average, economy, legal_balls / nullif(wickets, 0) AS bowling_strike_rate
FROM (
    SELECT page, kind, $career_figures,
           coalesce(sum(l.fours), 0)::BIGINT AS fours, coalesce(sum(l.sixes), 0)::BIGINT AS sixes,
           count(*) FILTER (l.runs BETWEEN 50 AND 99) AS fifties, count(*) FILTER (l.runs >= 100) AS hundreds,
           count(*) FILTER (l.wickets = 4) AS four_wickets, count(*) FILTER (l.wickets >= 5) AS five_wickets
    FROM selected l GROUP BY page, kind
)
