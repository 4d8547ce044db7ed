WITH
-- include plans/sql/app_log.sql
-- include plans/sql/confirmations.sql
choices AS (
    SELECT entity_id, epoch_ms, max(event_id) AS confirmation_id, max_by(plan, event_id) AS plan
    FROM confirmations
    WHERE plan IS NOT NULL
    GROUP BY ALL
),
paid AS (
    SELECT txn_id, entity_id, day, amount, lower(pay_model) AS pay_model, epoch_ms
    FROM ledger_txns
    WHERE txn_type = 'order' AND status = 'success'
)
SELECT txn_id, entity_id, day, amount, pay_model, confirmation_id, plan,
    CASE
        WHEN plan IS NULL THEN 'unconfirmed'
        WHEN pay_model IS NULL THEN 'unknown'
        WHEN pay_model = plan THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM paid ASOF LEFT JOIN choices USING (entity_id, epoch_ms)
