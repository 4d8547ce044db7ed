WITH
-- include plans/subscriptions/sql/steps/listed_orders.sql
SELECT * EXCLUDE amount FROM listed_orders WHERE amount IS NULL
