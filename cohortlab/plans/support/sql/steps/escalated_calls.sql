escalated_calls AS (
    FROM app_log
    SEMI JOIN (
        SELECT entity_id, day FROM app_log
        WHERE kind = 'bot_escalation' AND (props ->> 'context') = 'plans'
    ) USING (entity_id, day)
    WHERE kind = 'support_call' AND (props ->> 'direction') = 'in'
        AND try_cast(props ->> 'wrap_s' AS DOUBLE) <= 600
),
