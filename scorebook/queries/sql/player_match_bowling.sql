WITH bowled AS (
    SELECT player_id, b.match_id, min(bowler) AS player, min(batting_team) AS opponent_team,
           coalesce(sum(innings_charge), 0)::BIGINT AS runs_conceded, count(*) FILTER (legal) AS legal_balls,
           count(*) FILTER (credited) AS wickets, sum(wides + noballs)::BIGINT AS extras_conceded
    FROM ($scored) b JOIN ($links) k ON k.match_id = b.match_id AND short_name = bowler
    GROUP BY ALL
)
SELECT player_id, player, match_id,
       CASE WHEN opponent_team = team1 THEN team2 WHEN opponent_team = team2 THEN team1 END AS bowling_team,
       opponent_team, runs_conceded, legal_balls, wickets,
       round_even(6 * runs_conceded / nullif(legal_balls, 0) * 100, 0) / 100 AS economy,
       round_even(legal_balls / nullif(wickets, 0) * 100, 0) / 100 AS bowling_strike_rate, extras_conceded
FROM bowled LEFT JOIN dim_match USING (match_id)
