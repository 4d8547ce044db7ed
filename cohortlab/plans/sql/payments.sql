payments AS (
    SELECT * FROM ledger_txns
    WHERE txn_type = 'subscription_purchase' AND lower(owner_type) = 'driver'
),
