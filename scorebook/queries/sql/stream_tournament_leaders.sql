SELECT *, rank() OVER (PARTITION BY event_name, season ORDER BY runs DESC) AS run_rank,
       rank() OVER (PARTITION BY event_name, season ORDER BY wickets DESC) AS wicket_rank
FROM (
    SELECT event_name, season, person_uuid, $person_figures
    FROM ($person_balls) JOIN ($ingest_matches) USING (match_id)
    GROUP BY ALL
)
