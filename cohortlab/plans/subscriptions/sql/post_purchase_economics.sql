WITH
-- include plans/sql/purchases.sql
deployed AS (
    SELECT DISTINCT entity_id, list_name AS cohort
    FROM cohort_lists
    WHERE list_name IN ('low_price_test', 'low_price_control') AND day = '2025-04-18'
),
pay_days AS (
    SELECT entity_id, day, sum(gross) AS gross, sum(order_earnings) AS order_earnings,
        sum(margin) AS margin, sum(take) AS take, sum(plan_gross) AS plan_gross,
        sum(plan_margin) AS plan_margin, sum(plan_payout) AS plan_payout,
        sum(plan_incentives) AS plan_incentives, sum(plan_orders)::BIGINT AS plan_orders
    FROM earnings_daily
    GROUP BY entity_id, day
)
SELECT subscription_id, cohort, entity_id, day, rule_name, list_price,
    len(entries)::INTEGER AS order_count, pay_days.* EXCLUDE (entity_id, day)
FROM purchases
JOIN deployed USING (entity_id)
LEFT JOIN subscription_rules USING (rule_id)
LEFT JOIN pay_days USING (entity_id, day)
WHERE day >= '2025-04-19'
