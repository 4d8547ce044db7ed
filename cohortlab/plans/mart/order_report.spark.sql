-- Completed orders, and the entities that served them, per period.
-- Spark SQL with named parameters. A parameter that is null filters nothing.
WITH each_once AS (
    SELECT DISTINCT o.order_id, o.entity_id, o.day
    FROM {orders} AS o
    LEFT JOIN (SELECT DISTINCT service_id, category FROM {services}) AS s USING (service_id)
    WHERE o.status = 'completed'
        AND (:first_day IS NULL OR o.day >= :first_day)
        AND (:last_day IS NULL OR o.day <= :last_day)
        AND (:city IS NULL OR lower(o.city) = lower(:city))
        AND (:category IS NULL OR lower(s.category) = lower(:category))
)
SELECT
    CASE :grain
        WHEN 'day' THEN string(day)
        WHEN 'week' THEN concat(extract(YEAROFWEEK FROM day), '-', lpad(weekofyear(day), 2, '0'))
        WHEN 'month' THEN left(string(day), 7)
    END AS period,
    count(*) AS orders,
    count(DISTINCT entity_id) AS entities
FROM each_once
GROUP BY period
