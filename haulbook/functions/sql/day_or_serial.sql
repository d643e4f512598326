CASE WHEN trunc({{number $1}}) BETWEEN 2 AND DATE '2199-12-31' - DATE '1899-12-30'
     THEN DATE '1899-12-30' + trunc({{number $1}})::INTEGER
     ELSE {{day $1}} END
