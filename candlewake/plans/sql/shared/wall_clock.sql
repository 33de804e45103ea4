CASE WHEN regexp_full_match(trim(cell, ' '), '\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_strptime(
        regexp_replace(replace(trim(cell), 'T', ' '), '(Z|[+-]\d\d:\d\d)$', ''), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']
    ) END
