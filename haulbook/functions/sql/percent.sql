CASE WHEN $2 > 0 THEN 100 * ($1)::DOUBLE / ($2)::DOUBLE ELSE 0 END
