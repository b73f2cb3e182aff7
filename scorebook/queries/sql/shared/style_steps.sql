-- Each player's bowling style after every step of the clean-up.
WITH labels AS (SELECT term, target FROM name_lookups WHERE kind = 'bowling_style'),
replies AS (
    SELECT player_id, feed, source_order,
           trim(regexp_replace(
               CASE feed WHEN 'verified' THEN regexp_extract(styles, '(?i)bowling:([^|]*)', 1) ELSE f.bowling_style END,
               '[' || $space || ']+', ' ', 'g')) AS spelling
    FROM style_feeds f JOIN dim_player USING (player_id)
    WHERE http_status = '200'
      AND (feed = 'fallback'
           OR coalesce(regexp_replace(trim(returned_id, $space), '\.0\z', ''), '') = coalesce($profile_id, ''))
),
offers AS (
    SELECT player_id,
           arg_max(coalesce(target, spelling), source_order) FILTER (feed = 'verified') AS verified,
           arg_max(coalesce(target, spelling), source_order) FILTER (feed = 'fallback') AS fallback
    FROM replies LEFT JOIN labels ON term = lower(spelling) WHERE spelling <> '' GROUP BY ALL
),
steps AS (
    SELECT player_id, full_name,
           coalesce(trim(role, $space), '') = 'Wicketkeeper Batter' AS keeper,
           coalesce(bowling_style, '') AS at_start,
           lower(trim(at_start, $space)) IN ('', 'not available', 'nan') AS was_missing,
           NOT keeper AND was_missing AND verified IS NOT NULL AS from_verified,
           CASE WHEN keeper AND was_missing THEN 'Not Available' WHEN from_verified THEN verified
                ELSE at_start END AS after_verified,
           NOT keeper AND fallback IS NOT NULL
               AND lower(trim(after_verified, $space)) IN ('', 'not available', 'nan') AS from_fallback,
           CASE WHEN from_fallback THEN fallback ELSE after_verified END AS after_fallback,
           trim(regexp_replace(after_fallback, '[' || $space || ']+', ' ', 'g')) AS spelling
    FROM dim_player LEFT JOIN offers USING (player_id)
)
SELECT steps.*, coalesce(target, spelling) AS tidied, lower(tidied) IN ('', 'not available', 'nan') AS still_missing
FROM steps LEFT JOIN labels ON term = lower(spelling)
