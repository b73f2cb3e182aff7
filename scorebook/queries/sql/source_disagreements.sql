SELECT player_id, attribute, count(*) AS sources, count(DISTINCT claim) AS distinct_values,
       string_agg(DISTINCT claim, ' | ' ORDER BY claim) AS value_list, min(claim) FILTER (source IS NULL) AS own_value
FROM ($source_claims)
GROUP BY ALL
HAVING distinct_values > 1
