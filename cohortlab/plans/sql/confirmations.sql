confirmations AS (
    SELECT DISTINCT entity_id, day, epoch_ms, event_id, city, lower(props ->> 'plan') AS plan
    FROM app_log
    WHERE kind = 'plan_confirmed' AND entity_id IS NOT NULL
),
