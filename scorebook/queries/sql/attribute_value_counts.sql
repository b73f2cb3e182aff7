SELECT column_name, value, count(*) AS players, count(*) / (SELECT count(*) FROM dim_player) AS share
FROM dim_player
UNPIVOT INCLUDE NULLS (value FOR column_name IN (country, role, batting_style, bowling_style, photo_source))
GROUP BY column_name, value
