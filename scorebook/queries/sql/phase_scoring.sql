WITH phased AS (
    SELECT match_id, format, legal, runs_total, wicket, nullif(trim(batting_team, $space), '') AS team,
           CASE WHEN over_no IS NULL THEN 'unknown'
                WHEN over_no < if(format = 'T20', 6, 10) THEN 'opening'
                WHEN over_no < if(format = 'T20', 16, 40) THEN 'middle' ELSE 'closing' END AS phase
    FROM ($scored) JOIN dim_match USING (match_id)
    WHERE format IN ('T20', 'ODI', 'ODM') AND innings_no <= 2
)
SELECT team, format, phase, count(DISTINCT match_id) AS matches, count(*) AS deliveries,
       count(*) FILTER (legal) AS legal_balls, coalesce(sum(runs_total), 0)::BIGINT AS runs,
       count(*) FILTER (wicket = 1) AS wickets, 6 * runs / nullif(legal_balls, 0) AS run_rate
FROM phased WHERE team IS NOT NULL GROUP BY team, format, phase
