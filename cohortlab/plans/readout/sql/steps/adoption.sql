-- include plans/sql/app_log.sql
-- include plans/sql/confirmations.sql
-- include plans/sql/plan_choice.sql
-- include plans/sql/payments.sql
-- include plans/sql/bike_segments.sql
visits AS (
    SELECT entity_id, day, epoch_ms, event_id,
        props ->> 'screen' AS screen, props ->> 'source' AS source
    FROM app_log
    WHERE kind = 'screen_visit' AND day BETWEEN '2025-02-06' AND '2025-03-24'
        AND screen <> 'confirmation' AND (props ->> 'mode') NOT IN ('fleet', 'demo')
        AND entity_id IN (
            SELECT entity_id FROM bike_segments WHERE run_date BETWEEN '2025-02-06' AND '2025-03-24'
        )
),
buyers AS (
    SELECT entity_id, source AS purchase_source
    FROM visits SEMI JOIN payments USING (entity_id, day)
    WHERE screen IN ('pay_a', 'pay_b', 'pay_c')
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY day DESC, epoch_ms DESC, event_id DESC
    ) = 1
),
confirmers AS (
    SELECT entity_id, plan
    FROM confirmations
    WHERE day BETWEEN '2025-02-06' AND '2025-03-24'
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY day DESC, epoch_ms DESC, event_id DESC
    ) = 1
),
outcomes AS (
    SELECT m.*,
        m.entity_id IN (
            SELECT entity_id FROM payments WHERE day BETWEEN '2025-01-05' AND '2025-02-05'
        ) AS bought_before,
        m.entity_id IN (SELECT entity_id FROM visits) AS visited,
        buyers.entity_id IS NOT NULL AS purchased, purchase_source,
        confirmers.entity_id IS NOT NULL AS confirmed, plan
    FROM members AS m
    LEFT JOIN buyers ON buyers.entity_id = m.entity_id
    LEFT JOIN confirmers ON confirmers.entity_id = m.entity_id
),
