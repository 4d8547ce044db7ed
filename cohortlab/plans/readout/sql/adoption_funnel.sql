WITH
-- include plans/readout/sql/steps/adoption.sql
SELECT DISTINCT entity_id, arm, city, day AS visit_day, source, screen, bought_before, purchased,
    purchase_source, confirmed, plan
FROM outcomes LEFT JOIN visits USING (entity_id)
