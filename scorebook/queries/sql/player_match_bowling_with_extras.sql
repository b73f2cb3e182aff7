WITH linked AS MATERIALIZED ($crosswalk_people),
bowling AS (WITH match_people AS (FROM linked) FROM ($player_match_bowling))
FROM bowling FULL JOIN ($add_bowling_extras_breakdown) USING (player_id, match_id)
