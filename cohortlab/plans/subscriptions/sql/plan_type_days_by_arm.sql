WITH
-- include plans/sql/low_price.sql
-- include plans/sql/purchases.sql
-- include plans/subscriptions/sql/steps/rules.sql
SELECT arm, period, plan_type, count(DISTINCT entity_id) AS buyers,
    count(DISTINCT (entity_id, day)) AS purchase_days
FROM members
JOIN purchases USING (entity_id)
JOIN periods ON day BETWEEN first_day AND last_day
LEFT JOIN rules USING (rule_id)
WHERE amount > 0
GROUP BY ALL
