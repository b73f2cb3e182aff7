SELECT 'maidens' AS record, match_id, NULL::INT AS innings_no, NULL::INT AS over_no, bowler AS player, maidens AS value
FROM ($build_bowler_maidens) WHERE bowler IS NOT NULL
UNION ALL
SELECT 'not_out', match_id, innings_no, NULL, batter, 1 FROM ($batting_lines) WHERE NOT dismissed
UNION ALL
SELECT 'fastest_' || mark, match_id, innings_no, NULL, batter, arg_min(cum_balls, innings_seq)
FROM (SELECT *, unnest([50, 100]) AS mark FROM ($batting_progress))
WHERE cum_runs >= mark GROUP BY mark, match_id, innings_no, batter
UNION ALL
SELECT 'batter_over', match_id, innings_no, over_no, batter, sum(bat)::BIGINT
FROM ($scored) WHERE over_no IS NOT NULL AND batter IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'bowler_over', match_id, innings_no, over_no, bowler, sum(over_charge)::BIGINT
FROM ($scored) WHERE over_no IS NOT NULL AND bowler IS NOT NULL GROUP BY ALL
