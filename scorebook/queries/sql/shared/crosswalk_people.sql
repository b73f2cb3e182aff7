-- The safe crosswalk in the form of match_people.
SELECT match_id, fact_name AS short_name, player_id AS final_player_id FROM ($safe_crosswalk)
