WITH
-- include plans/subscriptions/sql/steps/spells.sql
SELECT spells.* EXCLUDE (start_ms, end_ms), count(DISTINCT order_id) AS orders
FROM spells JOIN order_facts USING (entity_id)
WHERE status = 'completed' AND completed_ms BETWEEN start_ms AND end_ms
GROUP BY ALL
