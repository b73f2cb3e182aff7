-- All lines of both facts, linked or not, with the team that each was played for.
SELECT *, batting_team AS team, batter AS name FROM ($fact_batting)
UNION ALL BY NAME
SELECT *, bowling_team AS team, bowler AS name FROM ($fact_bowling)
