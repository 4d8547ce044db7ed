WITH
-- include plans/sql/low_price.sql
-- include plans/sql/purchases.sql
-- include plans/subscriptions/sql/steps/rules.sql
labelled AS (
    SELECT arm, period, entity_id, unnest(['amount', 'list_price', 'plan_type']) AS cut,
        unnest([amount::VARCHAR, list_price::VARCHAR, plan_type]) AS label
    FROM members
    JOIN purchases USING (entity_id)
    JOIN periods ON day BETWEEN first_day AND last_day
    LEFT JOIN rules USING (rule_id)
    WHERE amount > 0
)
SELECT arm, period, cut, label, count(DISTINCT entity_id) AS buyers FROM labelled GROUP BY ALL
