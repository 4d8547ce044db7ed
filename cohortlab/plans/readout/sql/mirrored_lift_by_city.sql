WITH
-- include plans/readout/sql/steps/adopter_lift.sql
SELECT anchor_day, city, period_days, count(*) AS entities, avg(COLUMNS('_(pre|post|change)$'))
FROM anchors JOIN entity_lift USING (entity_id)
GROUP BY anchor_day, city, period_days
