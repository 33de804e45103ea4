$wall_clock - CASE WHEN regexp_matches(trim(cell), ':\d+[+-]\d\d:\d\d$')
    THEN try_cast(ltrim(right(trim(cell), 6), '+') || ':00' AS INTERVAL) ELSE INTERVAL 0 MINUTE END
