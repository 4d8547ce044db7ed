WITH
-- include plans/mart/sql/steps/open_day_txns.sql
SELECT entity_id, min(balance) AS min_balance, count(recharge) AS recharges,
    avg(recharge) AS mean_recharge
FROM open_day_txns
GROUP BY entity_id
