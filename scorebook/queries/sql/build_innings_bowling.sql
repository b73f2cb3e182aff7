SELECT match_id, innings_no, bowler, count(*) FILTER (credited) AS wickets,
       coalesce(sum(innings_charge), 0)::BIGINT AS runs_conceded
FROM ($scored)
GROUP BY ALL
