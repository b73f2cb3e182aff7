count(DISTINCT match_id) AS matches,
coalesce(sum(runs_batter) FILTER (batting), 0)::BIGINT AS runs,
count(*) FILTER (batting) AS balls_faced,
count(*) FILTER (NOT batting AND NOT list_has_any(string_split(coalesce(extras_type, ''), ','), ['wides', 'noballs']))
    AS legal_balls,
count(*) FILTER (NOT batting AND wicket = 1 AND coalesce(lower(trim(wicket_type, $space)), '')
                 NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')) AS wickets
