WITH
-- include plans/sql/services.sql
completed AS (
    SELECT order_id, entity_id, day, lower(o.city) AS city, category
    FROM order_facts AS o LEFT JOIN services USING (service_id)
    WHERE status = 'completed'
),
runs AS (
    SELECT 1 AS run, strftime(day, '%Y-%m-%d') AS period, * FROM completed
    WHERE day BETWEEN '2025-02-01' AND '2025-02-28' AND city = 'marrowgate' AND category = 'bike'
    UNION ALL
    SELECT 2, strftime(day, '%G-%V'), * FROM completed
    WHERE day <= '2025-02-28' AND city = 'ölvenna'
    UNION ALL
    SELECT 3, strftime(day, '%Y-%m'), * FROM completed
    UNION ALL
    SELECT 4, strftime(day, '%Y-%m'), * FROM completed WHERE city = 'x'' or ''a''=''a'
)
SELECT run, period, count(DISTINCT order_id) AS orders, count(DISTINCT entity_id) AS entities
FROM runs
GROUP BY run, period
