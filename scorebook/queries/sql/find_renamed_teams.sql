WITH spans AS (
    SELECT team, min(match_date) AS first_date, max(match_date) AS last_date
    FROM (SELECT match_date, trim(unnest([team1, team2]), $space) AS team FROM dim_match)
    WHERE team <> '' GROUP BY team
),
squads AS (
    SELECT trim(team, $space) AS team, list(DISTINCT player_id) AS squad
    FROM ($team_lines) WHERE player_id IS NOT NULL GROUP BY ALL
),
teams AS (FROM spans JOIN squads USING (team)),
pairs AS (
    SELECT o.team AS old_team, n.team AS new_team, o.last_date AS old_last_date, n.first_date AS new_first_date,
           len(list_intersect(o.squad, n.squad)) AS shared_players, list_unique(o.squad || n.squad) AS all_players
    FROM teams o JOIN teams n ON o.last_date < n.first_date
)
SELECT * EXCLUDE all_players, shared_players / all_players AS similarity,
       (row_number() OVER (PARTITION BY old_team ORDER BY similarity DESC, new_team))::INT AS rank,
       EXISTS (FROM name_lookups WHERE kind = 'team_alias' AND term = old_team AND target = new_team) AS known_alias
FROM pairs
WHERE shared_players > 0 AND 20 * shared_players >= all_players
