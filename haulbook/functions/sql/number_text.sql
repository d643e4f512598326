regexp_replace({{number $1}}::VARCHAR, '\.?0+$', '')
