WITH
-- include plans/sql/purchases.sql
SELECT a.amount AS amount_a, b.amount AS amount_b, count(DISTINCT entity_id) AS both_ever,
    count(DISTINCT entity_id) FILTER (a.day = b.day) AS both_same_day
FROM purchases AS a JOIN purchases AS b USING (entity_id)
WHERE 0 < a.amount AND a.amount < b.amount
GROUP BY ALL
