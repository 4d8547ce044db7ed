WITH
-- include plans/mart/sql/steps/open_day_txns.sql
SELECT entity_id, day, count(*) FILTER (balance < -200) AS low_balances,
    min(balance) AS min_balance, count(recharge) AS recharges, avg(recharge) AS mean_recharge
FROM open_day_txns
WHERE lower(owner_type) = 'driver'
GROUP BY entity_id, day
