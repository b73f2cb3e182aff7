WITH countries AS (
    SELECT country, code.target AS country_code, custom.term IS NOT NULL AS is_custom,
           code.term IS NOT NULL AS is_mapped,
           NOT is_custom AND country <> 'Not Available' AND coalesce(country_code, '') <> '' AS by_code,
           CASE WHEN is_custom THEN custom.target WHEN by_code THEN country_code || '.png' END AS wanted
    FROM (SELECT DISTINCT trim(country, $space) AS country FROM dim_player)
    LEFT JOIN name_lookups code ON code.kind = 'country_code' AND code.term = country
    LEFT JOIN name_lookups custom ON custom.kind = 'custom_image' AND custom.term = country
    WHERE country <> ''
)
SELECT country, country_code, CASE WHEN by_code THEN 'https://flags.example/w160/' || wanted END AS flag_url,
       'data:image/png;base64,' || to_base64(content) AS flag_data,
       CASE WHEN is_custom THEN if(content IS NULL, 'CUSTOM_FILE_MISSING', 'OK')
            WHEN by_code THEN if(content IS NULL, 'ASSET_MISSING', 'OK')
            WHEN is_mapped OR country = 'Not Available' THEN 'NO_FLAG' ELSE 'UNMAPPED' END AS status
FROM countries LEFT JOIN image_files ON folder = 'flags' AND file_name = wanted
