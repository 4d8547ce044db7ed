WITH
-- include plans/subscriptions/sql/steps/listed_orders.sql
SELECT * FROM listed_orders WHERE amount IS NOT NULL
