WITH
-- include plans/readout/sql/steps/adoption.sql
counted_buyers AS (
    FROM outcomes JOIN uploads USING (entity_id, arm, city)
    WHERE purchased AND purchase_source IS DISTINCT FROM 'plan_page'
),
labelled AS (
    SELECT *, 'source' AS cut, purchase_source AS label FROM counted_buyers
    UNION ALL BY NAME SELECT *, 'performance' AS cut, performance AS label FROM counted_buyers
    UNION ALL BY NAME SELECT *, 'consistency' AS cut, consistency AS label FROM counted_buyers
    UNION ALL BY NAME SELECT *, 'plan' AS cut, plan AS label FROM outcomes WHERE confirmed
)
SELECT arm, city, bought_before, cut, label, count(DISTINCT entity_id) AS entities
FROM labelled
GROUP BY ALL
