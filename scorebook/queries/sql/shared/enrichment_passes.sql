-- Each pass is the statement of its own query, with dim_player standing for the result of the pass before.
WITH after_country AS MATERIALIZED ($apply_country_career_enrichment),
after_profile AS MATERIALIZED (
    WITH dim_player AS (FROM after_country)
    SELECT p.* REPLACE (n.full_name AS full_name, n.role AS role, n.batting_style AS batting_style,
                        n.bowling_style AS bowling_style)
    FROM dim_player p JOIN ($apply_profile_enrichment) n ON n.player_id = p.player_id
),
after_birth_date AS MATERIALIZED (
    WITH dim_player AS (FROM after_profile)
    SELECT p.* REPLACE (n.date_of_birth AS date_of_birth)
    FROM dim_player p JOIN ($apply_birth_date_enrichment) n ON n.player_id = p.player_id
),
after_role AS MATERIALIZED (
    WITH dim_player AS (FROM after_birth_date)
    SELECT p.* REPLACE (n.role AS role) FROM dim_player p JOIN ($apply_inferred_roles) n ON n.player_id = p.player_id
),
after_style AS (
    WITH dim_player AS (FROM after_role)
    SELECT p.* REPLACE (n.bowling_style AS bowling_style)
    FROM dim_player p JOIN ($finalize_bowling_style) n ON n.player_id = p.player_id
)
