-- include plans/sql/app_log.sql
mandates AS (
    SELECT DISTINCT entity_id, day, epoch_ms, event_id, lower(props ->> 'status') AS status,
        CASE WHEN (props ->> 'created') SIMILAR TO '[0-9]{8}'
            THEN try_strptime(props ->> 'created', '%Y%m%d')::DATE
        END AS created
    FROM app_log
    WHERE kind = 'mandate' AND entity_id IS NOT NULL
),
