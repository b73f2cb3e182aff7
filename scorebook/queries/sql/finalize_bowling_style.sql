SELECT player_id, CASE WHEN still_missing THEN 'Not Available' ELSE tidied END AS bowling_style,
       CASE WHEN still_missing THEN 'none' WHEN NOT was_missing THEN 'existing' WHEN from_fallback THEN 'fallback'
            ELSE 'verified' END AS source
FROM ($style_steps)
