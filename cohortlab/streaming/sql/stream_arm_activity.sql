WITH
-- include plans/sql/low_price.sql
sized AS (SELECT *, count(*) OVER (PARTITION BY arm) AS arm_size FROM members)
SELECT arm, day, count(DISTINCT order_id) AS orders, count(DISTINCT entity_id) AS active_entities,
    orders / arm_size AS orders_per_member
FROM sized JOIN order_facts USING (entity_id)
WHERE status = 'completed'
GROUP BY arm, day, arm_size
