WITH
-- include plans/sql/app_log.sql
-- include plans/sql/rated_sessions.sql
-- include plans/support/sql/steps/escalated_calls.sql
steps AS (
    SELECT entity_id, start_ms AS epoch_ms, start_event_id AS event_id FROM rated_sessions
    UNION
    SELECT entity_id, epoch_ms, event_id FROM escalated_calls
),
successions AS (
    SELECT event_id AS start_event_id,
        lead(event_id) OVER (PARTITION BY entity_id ORDER BY epoch_ms, event_id) AS call_event_id
    FROM steps
)
SELECT DISTINCT start_event_id, c.entity_id, call_event_id, gap_s AS to_rate_s,
    (c.epoch_ms - rated_ms) / 1000 AS to_call_s,
    epoch(try_strptime(props ->> 'end', '%Y-%m-%d %H:%M:%S'))
        - epoch(try_strptime(props ->> 'start', '%Y-%m-%d %H:%M:%S')) AS talk_s,
    props ->> 'outcome' AS outcome, props ->> 'sub_outcome' AS sub_outcome
FROM rated_sessions
JOIN successions USING (start_event_id)
JOIN escalated_calls AS c ON c.event_id = call_event_id
