SELECT coalesce(proposed, 'Not Available') AS inferred_role, confidence, count(*) AS players,
       count(*) FILTER (known = proposed) AS same_role,
       count(*) FILTER (string_split(known, ' ')[-1] = string_split(proposed, ' ')[-1]) AS same_family,
       same_family / players AS agreement
FROM ($role_rules) JOIN (SELECT player_id, trim(role, $space) AS known FROM dim_player) USING (player_id)
WHERE known IN $known_roles
GROUP BY inferred_role, confidence
