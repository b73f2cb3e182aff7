SELECT match_id, file_no,
       CASE WHEN regexp_full_match(doc ->> '/info/dates/0', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(doc ->> '/info/dates/0' AS DATE) END AS match_date,
       doc ->> '/info/match_type' AS format, doc ->> '/info/gender' AS gender, doc ->> '/info/season' AS season,
       doc ->> '/info/venue' AS venue, doc ->> '/info/city' AS city,
       doc ->> '/info/teams/0' AS team1, doc ->> '/info/teams/1' AS team2, doc ->> '/info/event/name' AS event_name
FROM ($documents)
