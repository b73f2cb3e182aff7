FROM dim_match WHERE format IN ('T20', 'ODI') AND regexp_matches(season, '^20(1[2-9]|2[0-3])')
