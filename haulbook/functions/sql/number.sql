CASE WHEN regexp_full_match({{trimmed ($1)::VARCHAR}}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN try_cast({{trimmed ($1)::VARCHAR}} AS DECIMAL(18, 6))::DECIMAL(28, 6) END
