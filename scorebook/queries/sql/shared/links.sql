SELECT match_id, short_name, min(final_player_id) AS player_id
FROM match_people
GROUP BY ALL
HAVING count(DISTINCT final_player_id) = 1
