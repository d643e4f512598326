CASE WHEN {{number $1}} % 1 = 0 THEN {{number $1}}::BIGINT END
