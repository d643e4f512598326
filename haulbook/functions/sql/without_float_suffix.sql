regexp_replace({{trimmed ($1)::VARCHAR}}, '\.0$', '')
