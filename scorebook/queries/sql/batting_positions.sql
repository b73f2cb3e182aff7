WITH sightings AS (
    SELECT *, row_number() OVER (ORDER BY over_no NULLS LAST, ball NULLS LAST, delivery_seq, part) AS moment
    FROM ($named_players) WHERE part < 3
)
SELECT match_id, innings_no, player_id,
       (row_number() OVER (PARTITION BY match_id, innings_no ORDER BY min(moment)))::INT AS position
FROM sightings
GROUP BY match_id, innings_no, player_id
