WITH logged AS ($style_steps)
SELECT player_id, 'rule' AS source, full_name, at_start AS old_style, 'Not Available' AS new_style
FROM logged WHERE keeper AND was_missing
UNION ALL SELECT player_id, 'verified', full_name, at_start, after_verified FROM logged WHERE from_verified
UNION ALL SELECT player_id, 'fallback', full_name, after_verified, after_fallback FROM logged WHERE from_fallback
UNION ALL SELECT player_id, 'final_sentinel', full_name,
                 CASE lower(tidied) WHEN 'not available' THEN 'Not Available' ELSE tidied END, 'Not Available'
          FROM logged WHERE still_missing
