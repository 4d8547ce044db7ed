WITH
-- include plans/sql/low_price.sql
-- include plans/sql/purchases.sql
SELECT arm, period, count(DISTINCT entity_id) AS entities,
    count(DISTINCT (entity_id, day)) AS active_days, count(DISTINCT order_id) AS orders,
    round_even(100 * active_days / entities, 0) / 100 AS days_per_entity,
    round_even(100 * orders / entities, 0) / 100 AS orders_per_entity
FROM members JOIN order_facts USING (entity_id) JOIN periods ON day BETWEEN first_day AND last_day
WHERE status = 'completed' AND entity_id IN (
    SELECT entity_id FROM purchases WHERE amount > 0 AND day BETWEEN '2025-04-21' AND '2025-04-27'
)
GROUP BY arm, period
