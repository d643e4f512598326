coalesce(nullif(regexp_replace(upper($1), '[^A-Z0-9]', '', 'g'), ''), '(sem placa)')
