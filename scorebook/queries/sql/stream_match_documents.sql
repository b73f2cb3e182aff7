SELECT match_id, file_no, versions, format, count(seq) AS deliveries, coalesce(sum(runs_total), 0)::BIGINT AS runs,
       count(*) FILTER (wicket = 1) AS wickets
FROM (SELECT match_id, file_no, versions, doc ->> '/info/match_type' AS format FROM ($documents))
LEFT JOIN ($ingest_deliveries) USING (match_id)
GROUP BY ALL
