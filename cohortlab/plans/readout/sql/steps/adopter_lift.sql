-- include plans/sql/app_log.sql
-- include plans/sql/confirmations.sql
anchors AS (
    SELECT entity_id, city, day AS anchor_day,
        (DATE '2025-02-24' - day + 1)::INTEGER AS period_days, DATE '2024-12-23' AS active_from
    FROM confirmations
    WHERE day BETWEEN '2025-01-24' AND '2025-02-23'
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY day, epoch_ms, event_id) = 1
),
paid AS (FROM ledger_txns WHERE service = 'bike'),
-- include plans/readout/sql/steps/lift.sql
