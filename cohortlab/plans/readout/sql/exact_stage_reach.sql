-- The distinct counts that approx_stage_reach estimates.
WITH signs AS (
    SELECT entity_id, day, city, replace(kind, 'app_open', 'opened') AS stage
    FROM app_events WHERE kind IN ('app_open', 'online')
    UNION ALL
    SELECT entity_id, day, city, event_type
    FROM dispatch_events WHERE event_type IN ('offered', 'accepted')
    UNION ALL
    SELECT entity_id, day, city, 'ordered' FROM order_facts WHERE status = 'completed'
)
SELECT stage, lower(city) AS place, date_trunc('week', day)::DATE AS week_start,
    count(*) AS row_count, count(DISTINCT entity_id) AS entities
FROM signs
WHERE entity_id IS NOT NULL AND city IS NOT NULL
GROUP BY stage, CUBE (place, week_start)
