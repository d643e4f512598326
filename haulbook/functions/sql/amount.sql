coalesce({{number $1}}, 0)
