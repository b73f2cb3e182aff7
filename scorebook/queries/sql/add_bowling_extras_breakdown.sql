SELECT player_id, b.match_id, sum(wides)::BIGINT AS wides_conceded, sum(noballs)::BIGINT AS noballs_conceded,
       sum(b.byes)::BIGINT AS byes, sum(b.legbyes)::BIGINT AS legbyes, sum(b.penalty)::BIGINT AS penalty,
       sum(wides + noballs + b.byes + b.legbyes + b.penalty)::BIGINT AS all_extras
FROM ($scored) b JOIN ($safe_crosswalk) k ON k.match_id = b.match_id AND fact_name = bowler
GROUP BY ALL
