SELECT * REPLACE (weight::DOUBLE AS weight, goods_value::DOUBLE AS goods_value,
                  dedicated_cost::DOUBLE AS dedicated_cost, ltl_cost::DOUBLE AS ltl_cost)
FROM {{saving_lines}}
