WITH dates AS (
    SELECT player_id, date_of_birth AS stored, date_of_birth_new,
           try_cast(regexp_extract(trim(date_of_birth, $space), '^[0-9]{4}-[0-9]{2}-[0-9]{2}\z') AS DATE) AS old_day,
           try_cast(regexp_extract(trim(date_of_birth_new, $space), '^[0-9]{4}-[0-9]{2}-[0-9]{2}\z') AS DATE)
               AS new_day,
           old_day IS NULL AND new_day IS NOT NULL AND metadata_source <> '' AS filled
    FROM dim_player LEFT JOIN enrichment_preview USING (player_id)
)
SELECT player_id, CASE WHEN filled THEN new_day::VARCHAR ELSE stored END AS date_of_birth, date_of_birth_new,
       CASE WHEN filled THEN 'Filled from exact profile-ID metadata' WHEN old_day = new_day THEN 'Exact agreement'
            WHEN old_day <> new_day THEN 'Conflict - existing preserved' ELSE 'No new DOB' END AS dob_status
FROM dates
