WITH texts AS (
    FROM (SELECT trim(COLUMNS(*)::VARCHAR, $space) FROM dim_player) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    WHERE lower(text) NOT IN $missing_words
)
SELECT column_name, count(text) AS filled, (SELECT count(*) FROM dim_player) - count(text) AS missing,
       count(DISTINCT text) AS distinct_values, min(text) AS min_value, max(text) AS max_value,
       count(text) / nullif((SELECT count(*) FROM dim_player), 0) AS coverage
FROM (SELECT column_name FROM (DESCRIBE dim_player)) LEFT JOIN texts USING (column_name)
GROUP BY column_name
