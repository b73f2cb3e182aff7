SELECT match_id, innings_no, batter, 1 AS duck FROM ($batting_lines) WHERE is_duck
