WITH
-- include plans/sql/app_log.sql
-- include plans/sql/services.sql
call_days AS (
    SELECT day, count(*) AS calls
    FROM app_log
    WHERE kind = 'support_call' AND (props ->> 'direction') = 'in'
        AND lower(props ->> 'service') = 'bike'
    GROUP BY day
),
order_days AS (
    SELECT day, count(DISTINCT order_id) AS orders
    FROM order_facts JOIN services USING (service_id)
    WHERE status = 'completed' AND category = 'bike'
    GROUP BY day
),
counts AS (
    FROM call_days LEFT JOIN order_days USING (day)
    UNION ALL
    SELECT NULL, (SELECT coalesce(sum(calls), 0)::BIGINT FROM call_days),
        (SELECT coalesce(sum(orders), 0)::BIGINT FROM order_days)
)
SELECT *, 100 * calls / nullif(orders, 0) AS calls_per_100_orders FROM counts
