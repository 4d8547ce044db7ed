SELECT entity_id, day,
    count(*) FILTER (kind = 'app_open') AS opens,
    count(*) FILTER (kind = 'online') AS onlines,
    count(*) FILTER (kind = 'offline') AS offlines,
    min(epoch_ms) FILTER (kind = 'app_open') AS first_open_ms,
    max(loaded_day) AS last_loaded_day
FROM app_events
WHERE kind IN ('app_open', 'online', 'offline') AND entity_id IS NOT NULL
GROUP BY entity_id, day
