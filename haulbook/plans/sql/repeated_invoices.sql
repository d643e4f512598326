SELECT first_row_no, company, nff AS invoice_no, day, copies,
       ((copies - 1) * weight)::DOUBLE AS excess_weight,
       ((copies - 1) * goods_value)::DOUBLE AS excess_value
FROM (SELECT * EXCLUDE (row_no), min(row_no) AS first_row_no, count(*) AS copies
      FROM {{invoice_rows}} GROUP BY ALL)
WHERE copies > 1
