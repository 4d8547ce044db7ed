WITH
-- include plans/subscriptions/sql/steps/spells.sql
SELECT * FROM spells
