WITH
-- include plans/sql/low_price.sql
-- include plans/sql/purchases.sql
populations AS (
    SELECT 'all' AS population, * FROM members
    UNION ALL
    SELECT 'buyers', * FROM members
    WHERE entity_id IN (
        SELECT entity_id FROM purchases
        WHERE amount > 0 AND day BETWEEN '2025-04-21' AND '2025-04-27'
    )
),
stages AS (
    SELECT entity_id, day, if(kind = 'app_open', 'opened', kind) AS stage
    FROM app_events WHERE kind IN ('app_open', 'online')
    UNION
    SELECT entity_id, day, event_type
    FROM dispatch_events WHERE event_type IN ('offered', 'accepted') AND order_id IS NOT NULL
    UNION
    SELECT entity_id, day, 'ordered' FROM order_facts WHERE status = 'completed'
)
SELECT population, arm, period, stage,
    count(DISTINCT entity_id) AS entities, count(*) AS entity_days
FROM populations JOIN stages USING (entity_id) JOIN periods ON day BETWEEN first_day AND last_day
GROUP BY ALL
