SELECT player_id, $career_figures,
       coalesce(sum(l.fours), 0)::BIGINT AS fours, coalesce(sum(l.sixes), 0)::BIGINT AS sixes,
       count(*) FILTER (l.runs BETWEEN 50 AND 99) AS fifties, count(*) FILTER (l.runs >= 100) AS hundreds
FROM ($linked_lines) l
GROUP BY player_id
