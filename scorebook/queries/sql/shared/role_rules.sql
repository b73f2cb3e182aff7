-- The role that the rules give each player, null where they give none.
SELECT player_id,
       bowl_innings >= 2 AND (share >= 0.25 OR bpm >= 6 OR bpi >= 12) AS meaningful,
       bowl_innings >= 3 AND bpi >= 9 AND (share >= 0.4 OR bpm >= 9) AS regular,
       bowl_innings >= 3 AND share >= 0.6 AND bpi >= 15 AS heavy,
       CASE WHEN bat_innings = 0 THEN CASE WHEN meaningful THEN 'Bowler' END
            WHEN heavy AND median_position >= 7 THEN 'Bowler'
            WHEN regular THEN CASE WHEN median_position <= 4.5 AND NOT heavy THEN 'Batting Allrounder'
                                   WHEN median_position >= 6 AND (heavy OR bpi >= 18) THEN 'Bowling Allrounder'
                                   ELSE 'Allrounder' END
            WHEN median_position <= 3.5 THEN 'Top order Batter'
            WHEN median_position <= 7 THEN 'Middle order Batter'
            ELSE 'Batter' END AS proposed,
       greatest(bat_innings, bowl_innings) AS n,
       (matches >= 8)::INT + (matches >= 20)::INT + (n >= 8)::INT + (matches >= 5 AND n >= 3)::INT AS points,
       CASE WHEN proposed IS NULL THEN 'NONE' WHEN points > 2 THEN 'HIGH' WHEN points > 1 THEN 'MEDIUM'
            ELSE 'LOW' END AS confidence
FROM ($role_features)
