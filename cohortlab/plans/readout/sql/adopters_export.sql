WITH
-- include plans/readout/sql/steps/adoption.sql
SELECT entity_id, arm, city, bought_before, purchased, confirmed
FROM outcomes
WHERE purchased OR confirmed
