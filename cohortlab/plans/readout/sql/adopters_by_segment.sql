WITH
-- include plans/readout/sql/steps/adoption.sql
SELECT arm, city, bought_before, performance, consistency, count(DISTINCT entity_id) AS base,
    count(DISTINCT entity_id) FILTER (purchased OR confirmed) AS adopters,
    100 * adopters / base AS adopted_pct
FROM outcomes JOIN uploads USING (entity_id, arm, city)
GROUP BY arm, city, bought_before, performance, consistency
