-- include plans/sql/app_log.sql
-- include plans/sql/payments.sql
credited_visits AS (
    SELECT entity_id, day, event_id AS visit_event_id, props ->> 'source' AS source
    FROM app_log
    WHERE kind = 'screen_visit' AND (props ->> 'screen') IN ('pay_a', 'pay_b', 'pay_c')
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, day ORDER BY epoch_ms DESC, event_id DESC
    ) = 1
),
