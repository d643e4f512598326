WITH RECURSIVE sighting AS (
    SELECT DISTINCT customer, {{clean nome_cliente}} AS name, {{postal_code cod_cep}} AS postal
    FROM {{invoice_rows}} WHERE customer IS NOT NULL
), link AS (
    SELECT DISTINCT a.customer AS here, b.customer AS there
    FROM sighting a JOIN sighting b USING (name, postal)
    WHERE name != '' AND ltrim(postal, '0') != ''
), reached(customer, other) AS (
    SELECT customer, customer FROM sighting
    UNION
    SELECT customer, there FROM reached JOIN link ON here = other
)
SELECT customer, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY customer
