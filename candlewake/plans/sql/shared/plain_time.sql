CASE WHEN regexp_full_match(trim(cell, ' '), '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?')
    THEN try_strptime(trim(cell), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END
