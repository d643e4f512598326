try_cast(regexp_extract({{trimmed $1}},
    '^((19|20|21)\d\d-\d\d-\d\d)( \d\d?:\d\d(:\d\d(\.\d+)?)?)?$', 1) AS DATE)
