WITH results AS MATERIALIZED ($match_results),
both_ways AS (
    SELECT match_id, team1 AS team, team2 AS opponent, result, winner FROM results
    UNION SELECT match_id, team2, team1, result, winner FROM results
),
grains AS (
    SELECT 'team,opponent' AS grain, * FROM both_ways WHERE team <> opponent
    UNION ALL SELECT 'team', * REPLACE (NULL AS opponent) FROM both_ways WHERE team IS NOT NULL
)
SELECT grain, team, opponent, count(*) AS matches, count(*) FILTER (winner = team) AS wins,
       count(*) FILTER (winner <> team) AS losses, count(*) FILTER (result = 'tie') AS ties,
       count(*) FILTER (result = 'draw') AS draws, count(*) FILTER (result = 'no result') AS no_results,
       count(*) FILTER (result = 'unknown') AS unknown_results
FROM grains GROUP BY ALL
