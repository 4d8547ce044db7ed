WITH
-- include plans/sql/purchases.sql
SELECT subscription_id, revision, entity_id, day, epoch_ms, rule_id, amount, consumed, orders_json
FROM purchases
