regexp_replace({{without_float_suffix coalesce($1, '')}}, '[^0-9]', '', 'g')
