-- Ledger rows on an app-open day of their entity, with the main wallet's balance.
open_day_txns AS (
    SELECT entity_id, day, owner_type,
        CASE WHEN txn_type = 'recharge' THEN amount END AS recharge,
        CASE WHEN json_valid(balances_json) THEN
            CASE WHEN json_type(balances_json, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (balances_json ->> '$[0]')::DOUBLE
            END
        END AS balance
    FROM ledger_txns
    SEMI JOIN (FROM app_events WHERE kind = 'app_open') USING (entity_id, day)
),
