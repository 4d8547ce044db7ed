WITH
-- include plans/sql/purchases.sql
sales AS (
    SELECT entity_id, day, count(*) AS n, sum(amount) AS paid
    FROM purchases
    WHERE amount > 0
    GROUP BY ALL
),
wallet AS (
    SELECT entity_id, day, count(*) FILTER (txn_type = 'subscription_purchase') AS debits,
        -sum(amount) FILTER (txn_type = 'subscription_purchase') AS debited,
        sum(amount) FILTER (txn_type = 'subscription_refund') AS credited
    FROM ledger_txns
    WHERE lower(owner_type) = 'driver' AND status = 'success'
        AND txn_type IN ('subscription_purchase', 'subscription_refund')
    GROUP BY ALL
),
books AS (
    SELECT entity_id, day, sum(plan_purchase_amount) AS entered
    FROM earnings_daily
    WHERE plan_purchase_amount != 0
    GROUP BY ALL
)
SELECT entity_id, day, coalesce(n, 0) AS purchases, coalesce(paid, 0) AS sold,
    coalesce(debits, 0) AS charges, coalesce(debited, 0) AS charged,
    coalesce(credited, 0) AS refunded, coalesce(entered, 0) AS booked,
    charged - refunded - sold AS wallet_gap, booked - sold AS finance_gap,
    ['ok', 'wallet', 'finance', 'both'][1 + (wallet_gap != 0)::INT + 2 * (finance_gap != 0)::INT]
        AS verdict
FROM sales
FULL JOIN wallet USING (entity_id, day)
FULL JOIN books USING (entity_id, day)
