WITH innings AS (
    SELECT match_id, unnest(items) AS item, generate_subscripts(items, 1) AS innings_no
    FROM (SELECT match_id, (doc -> 'innings')::JSON[] AS items FROM ($documents))
),
overs AS (
    SELECT match_id, innings_no, batting_team, unnest(items) AS item, generate_subscripts(items, 1) AS over_place
    FROM (SELECT match_id, innings_no, item ->> 'team' AS batting_team, (item -> 'overs')::JSON[] AS items FROM innings)
),
balls AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS ball
    FROM (SELECT * EXCLUDE (item), (item ->> 'over')::INT AS over_no, (item -> 'deliveries')::JSON[] AS items
          FROM overs)
)
SELECT match_id, (row_number() OVER (PARTITION BY match_id ORDER BY innings_no, over_place, ball))::INT AS seq,
       innings_no::INT AS innings_no, over_no, ball::INT AS ball, batting_team,
       item ->> 'batter' AS batter, item ->> 'non_striker' AS non_striker, item ->> 'bowler' AS bowler,
       (item ->> '/runs/batter')::INT AS runs_batter, (item ->> '/runs/extras')::INT AS runs_extras,
       (item ->> '/runs/total')::INT AS runs_total,
       nullif(array_to_string(list_sort(json_keys(item -> 'extras')), ','), '') AS extras_type,
       coalesce(json_array_length(item -> 'wickets') > 0, false)::INT AS wicket,
       item ->> '/wickets/0/kind' AS wicket_type, item ->> '/wickets/0/player_out' AS player_out
FROM balls
