bot_steps AS (
    SELECT DISTINCT entity_id, epoch_ms, event_id, kind, props ->> 'csat' AS csat
    FROM app_log
    WHERE kind IN ('bot_start', 'bot_rating') AND entity_id IS NOT NULL
        AND (props ->> 'context') = 'plans'
),
rated_sessions AS (
    SELECT event_id AS start_event_id, lead(event_id) OVER w AS rating_event_id, entity_id,
        epoch_ms AS start_ms, lead(epoch_ms) OVER w AS rated_ms,
        (rated_ms - epoch_ms) / 1000 AS gap_s, lead(csat) OVER w AS csat
    FROM bot_steps
    WINDOW w AS (PARTITION BY entity_id ORDER BY epoch_ms, event_id)
    QUALIFY kind = 'bot_start' AND lead(kind) OVER w = 'bot_rating'
),
