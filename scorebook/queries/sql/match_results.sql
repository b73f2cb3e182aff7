WITH fixtures AS (
    SELECT match_id, nullif(trim(team1, $space), '') AS team1, nullif(trim(team2, $space), '') AS team2,
           lower(trim(status, $space)) AS status, trim(awarded_to, $space) AS awarded_to
    FROM dim_match LEFT JOIN match_reports USING (match_id)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_order DESC) = 1
),
innings AS (
    SELECT match_id, innings_no, min(nullif(trim(batting_team, $space), '')) AS team,
           sum(deciding_runs) AS runs, count(*) FILTER (wicket = 1) AS wickets
    FROM ($first_copies) GROUP BY ALL
),
sides AS (
    SELECT match_id, list({'team': team, 'runs': runs, 'innings': innings, 'last': last, 'wickets': wickets}
                          ORDER BY runs DESC) AS side
    FROM (SELECT match_id, team, sum(runs) AS runs, count(*) AS innings, max(innings_no) AS last,
                 arg_max(wickets, innings_no) AS wickets
          FROM innings GROUP BY ALL)
    GROUP BY ALL
),
played_out AS (
    SELECT match_id, side[1] AS high, side[2] AS low FROM fixtures JOIN sides USING (match_id)
    WHERE status = 'completed' AND len(side) = 2 AND side[1].team IN (team1, team2) AND side[2].team IN (team1, team2)
),
known AS (
    SELECT match_id, 'win' AS result, high.team AS winner,
           CASE WHEN high.last > low.last THEN 'wickets' WHEN high.innings < low.innings THEN 'innings and runs'
                ELSE 'runs' END AS margin_type,
           if(high.last > low.last, 10 - high.wickets, high.runs - low.runs)::BIGINT AS margin
    FROM played_out WHERE high.runs > low.runs
    UNION ALL SELECT match_id, 'tie', NULL, NULL, NULL FROM played_out WHERE high.runs = low.runs
    UNION ALL SELECT match_id, 'draw', NULL, NULL, NULL FROM fixtures WHERE status = 'drawn'
    UNION ALL SELECT match_id, 'no result', NULL, NULL, NULL FROM fixtures WHERE status = 'abandoned'
    UNION ALL
    SELECT match_id, 'win', awarded_to, NULL, NULL FROM fixtures
    WHERE status = 'awarded' AND awarded_to IN (team1, team2)
)
SELECT match_id, team1, team2, coalesce(result, 'unknown') AS result, winner, margin_type, margin
FROM fixtures LEFT JOIN known USING (match_id)
