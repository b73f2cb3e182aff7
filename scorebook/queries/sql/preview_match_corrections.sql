WITH states AS (
    SELECT 'stored' AS state, delivery_seq AS seq, * FROM ball_by_ball SEMI JOIN ($documents) USING (match_id)
    UNION ALL BY NAME
    SELECT 'received' AS state, * FROM ($ingest_deliveries)
    WHERE match_id IN (SELECT match_id FROM ball_by_ball UNION SELECT match_id FROM dim_match)
),
balls AS (
    -- The first stored and the first received copy of a numbered ball are a pair; any other row is alone.
    SELECT state, match_id, innings_no, over_no, ball, delivery_seq,
           if(over_no IS NOT NULL AND ball IS NOT NULL
              AND seq = min(seq) OVER (PARTITION BY state, match_id, innings_no, over_no, ball),
              '', state || seq) AS pair,
           nullif(COLUMNS(* EXCLUDE (state, seq, match_id, innings_no, over_no, ball, delivery_seq))::VARCHAR, '')
    FROM states
)
SELECT match_id, innings_no, over_no, ball, min(delivery_seq) AS delivery_seq, column_name,
       min(text) FILTER (state = 'stored') AS old_value, min(text) FILTER (state = 'received') AS new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased' ELSE 'altered' END AS change
FROM balls
UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (COLUMNS(* EXCLUDE (state, match_id, innings_no, over_no, ball, delivery_seq, pair)))
)
GROUP BY match_id, innings_no, over_no, ball, pair, column_name
HAVING count(*) = 2 AND old_value IS DISTINCT FROM new_value
UNION ALL
SELECT match_id, innings_no, over_no, ball, min(delivery_seq), 'ball', NULL, NULL,
       if(min(state) = 'stored', 'ball_lost', 'ball_added')
FROM balls
GROUP BY match_id, innings_no, over_no, ball, pair
HAVING count(*) = 1
