WITH links AS ($links)
SELECT striker.player_id AS batter_id, bowling.player_id AS bowler_id, count(DISTINCT b.match_id) AS matches,
       count(*) AS balls, sum(bat)::BIGINT AS runs, count(*) FILTER (bat = 4) AS fours,
           count(*) FILTER (bat = 6) AS sixes,
       count(*) FILTER (credited AND player_out = batter) AS dismissals,
       100 * runs / balls AS strike_rate, runs / nullif(dismissals, 0) AS average
FROM ($scored) b
JOIN links striker ON striker.match_id = b.match_id AND striker.short_name = batter
JOIN links bowling ON bowling.match_id = b.match_id AND bowling.short_name = bowler
GROUP BY batter_id, bowler_id
