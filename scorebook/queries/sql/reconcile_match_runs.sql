SELECT b.match_id, coalesce(sum(runs_total), 0)::BIGINT AS total_runs, sum(bat)::BIGINT AS batter_runs,
       sum(ext)::BIGINT AS extras, total_runs - batter_runs - extras AS gap,
       coalesce(sum(innings_charge), 0)::BIGINT AS innings_rule, sum(over_charge)::BIGINT AS over_rule,
       coalesce(sum(bat) FILTER (player_id IS NULL), 0)::BIGINT AS unlinked_runs,
       gap = 0 AND unlinked_runs = 0 AND innings_rule = over_rule AS balanced
FROM ($scored) b LEFT JOIN ($links) k ON k.match_id = b.match_id AND short_name = batter
GROUP BY b.match_id
