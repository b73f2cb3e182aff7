SELECT person_uuid,
       arg_max(new_player_id, source_order) FILTER (action = 'CREATE_NEW_ID') AS split_id,
       arg_max(new_player_id, source_order) FILTER (action = 'USE_CANONICAL_ID') AS canonical_id
FROM identity_decisions WHERE new_player_id IS NOT NULL GROUP BY ALL
