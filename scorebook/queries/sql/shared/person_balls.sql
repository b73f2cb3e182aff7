-- Each delivery of the documents once for its batter and once for its bowler, where the registry knows them.
FROM (SELECT *, unnest([batter, bowler]) AS name, unnest([true, false]) AS batting FROM ($ingest_deliveries))
JOIN ($document_people) USING (match_id, name)
WHERE person_uuid IS NOT NULL
