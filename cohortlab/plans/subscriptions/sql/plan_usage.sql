WITH
-- include plans/sql/purchases.sql
-- include plans/subscriptions/sql/steps/rules.sql
SELECT subscription_id, entity_id, day, amount, list_price, plan_type, plan_limit,
    len(entries)::INTEGER AS order_count,
    [try_cast(e ->> 'commission_saved' AS DOUBLE) FOR e IN entries] AS commission_saved,
    [try_cast(e ->> 'earnings' AS DOUBLE) FOR e IN entries] AS earnings
FROM purchases LEFT JOIN rules USING (rule_id)
WHERE amount > 0
