-- include plans/sql/low_price.sql
-- include plans/sql/purchases.sql
listed AS (
    SELECT arm, period, amount, entity_id, unnest(entries) ->> 'order_id' AS order_id
    FROM members JOIN purchases USING (entity_id) JOIN periods ON day BETWEEN first_day AND last_day
    WHERE amount > 0
),
listed_orders AS (
    SELECT arm, period, amount,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT entity_id) AS entities,
        count(DISTINCT order_id) FILTER (day IS NOT NULL) AS completed_orders,
        count(DISTINCT (entity_id, day)) FILTER (day IS NOT NULL) AS entity_days
    FROM listed
    LEFT JOIN (SELECT order_id, day FROM order_facts WHERE status = 'completed') USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY arm, period, ROLLUP (amount)
),
