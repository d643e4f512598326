CASE WHEN $2 > 0
     THEN (sign($1) * ((2 * abs({{whole_units $1}}) * (10 ** $3)::HUGEINT + {{whole_units $2}})
                       // (2 * {{whole_units $2}})))::DOUBLE / 10 ** $3
     ELSE 0 END
