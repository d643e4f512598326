WITH failed AS {{redelivery_rows}}, marked AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY customer ORDER BY day) > 7, true) AS opens
    FROM (SELECT DISTINCT customer, day FROM failed)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer ORDER BY day) AS episode FROM marked
)
SELECT customer, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS redeliveries,
       count(DISTINCT carrier_code) AS carriers, count(DISTINCT reason) AS reasons,
       sum(weight)::DOUBLE AS weight
FROM failed JOIN numbered USING (customer, day)
GROUP BY customer, episode
HAVING redeliveries > 1
