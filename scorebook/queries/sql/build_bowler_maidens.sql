SELECT match_id, bowler, count(*) FILTER (is_maiden) AS maidens
FROM (
    SELECT match_id, innings_no, over_no, bowler, count(*) FILTER (legal) >= 6 AND sum(over_charge) = 0 AS is_maiden
    FROM ($scored) GROUP BY ALL
)
GROUP BY ALL
