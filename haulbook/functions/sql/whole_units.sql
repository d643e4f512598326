(($1)::DECIMAL(27, 7) * 10000000)::HUGEINT
