WITH
-- include plans/sql/services.sql
completed AS (
    SELECT DISTINCT order_id, entity_id, lower(o.city) AS city, day, trip_km, completed_ms,
        coalesce(category, 'unknown') AS category
    FROM order_facts AS o LEFT JOIN services USING (service_id)
    WHERE status = 'completed' AND entity_id IS NOT NULL
),
by_period AS (
    SELECT *, 'daily' AS time_level, day AS first_day FROM completed
    UNION ALL SELECT *, 'weekly', date_trunc('week', day) FROM completed
    UNION ALL SELECT *, 'monthly', date_trunc('month', day) FROM completed
)
SELECT entity_id, city, time_level, strftime(first_day, '%Y-%m-%d-00-00') AS time_value, hierarchy,
    count(*) AS orders,
    coalesce(sum(trip_km), 0) AS trip_km,
    min(completed_ms) AS first_completed_ms,
    max(completed_ms) AS last_completed_ms
FROM (SELECT *, unnest([category, 'NA']) AS hierarchy FROM by_period)
GROUP BY ALL
