-- Every team and match it played, joined to all deliveries of that match.
WITH fixtures AS (
    SELECT * REPLACE (nullif(trim(team1, $space), '') AS team1, nullif(trim(team2, $space), '') AS team2)
    FROM dim_match
),
sides AS (
    SELECT match_id, team1 AS team, team2 AS opponent FROM fixtures
    UNION
    SELECT match_id, team2, team1 FROM fixtures
)
SELECT *, nullif(trim(batting_team, $space), '') AS batting_side
FROM sides JOIN fixtures USING (match_id) LEFT JOIN ($scored) USING (match_id)
WHERE team IS NOT NULL
