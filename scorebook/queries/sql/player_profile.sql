SELECT player_id, full_name, country, date_of_birth, role, batting_style, bowling_style, photo_url,
       count(DISTINCT match_id) AS matches, coalesce(sum(l.runs), 0)::BIGINT AS runs,
       coalesce(sum(l.wickets), 0)::BIGINT AS wickets, max(l.runs) AS best_score, max(l.wickets) AS best_wickets,
       first(runs_conceded ORDER BY l.wickets DESC NULLS LAST, runs_conceded) AS best_conceded
FROM dim_player LEFT JOIN ($linked_lines) l USING (player_id)
GROUP BY ALL
