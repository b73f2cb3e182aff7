WITH RECURSIVE steps AS (SELECT term AS team, target FROM name_lookups WHERE kind = 'team_alias' AND target <> term),
walks AS (
    SELECT team, target AS club, [team] AS seen FROM steps
    UNION ALL
    SELECT w.team, target, list_append(seen, club)
    FROM walks w JOIN steps s ON s.team = club WHERE NOT list_contains(seen, club)
),
ends AS (SELECT team, club AS present_name FROM walks WHERE club NOT IN (SELECT team FROM steps)),
figures AS (
    SELECT coalesce(present_name, team) AS club, count(DISTINCT team) AS "names",
           min(match_date) AS first_date, max(match_date) AS last_date, $team_figures
    FROM ($team_balls) LEFT JOIN ends USING (team) GROUP BY 1
)
SELECT club, "names", matches, * EXCLUDE (club, "names", matches) FROM figures
