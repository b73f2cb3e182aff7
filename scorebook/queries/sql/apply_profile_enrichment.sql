WITH cleaned AS (
    SELECT player_id, metadata_source,
           nullif(nullif(nullif(nullif(nullif(trim(COLUMNS('^(full_name|role|batting_style|bowling_style)'), $space),
                                              ''), 'nan'), 'NaN'), 'None'), '<NA>')
    FROM dim_player LEFT JOIN enrichment_preview USING (player_id)
)
SELECT player_id, coalesce(c.full_name, full_name_new) AS full_name, coalesce(c.role, role_new) AS role,
       coalesce(c.batting_style, batting_style_new) AS batting_style,
       coalesce(c.bowling_style, bowling_style_new) AS bowling_style,
       (c.full_name IS NULL AND full_name_new IS NOT NULL)::INT + (c.role IS NULL AND role_new IS NOT NULL)::INT
           + (c.batting_style IS NULL AND batting_style_new IS NOT NULL)::INT
           + (c.bowling_style IS NULL AND bowling_style_new IS NOT NULL)::INT AS fields_filled,
       CASE WHEN metadata_source <> '' THEN 'Exact profile ID' END AS match_method
FROM cleaned c
