WITH
-- include plans/readout/sql/steps/adopter_lift.sql
SELECT anchor_day, count(*) AS entities, avg(COLUMNS('_(pre|post|change)$'))
FROM anchors JOIN entity_lift USING (entity_id)
WHERE anchor_day <= '2025-02-14'
GROUP BY anchor_day
HAVING entities > 10
