WITH
-- include plans/sql/low_price.sql
-- include plans/sql/purchases.sql
-- include plans/sql/bike_segments.sql
latest AS (
    FROM bike_segments
    WHERE run_date BETWEEN '2025-04-10' AND '2025-04-27'
    QUALIFY run_date = max(run_date) OVER (PARTITION BY entity_id)
)
SELECT entity_id, count(*) AS purchases, contact, gig_segment
FROM purchases
JOIN members USING (entity_id)
JOIN entity_profile USING (entity_id)
LEFT JOIN latest USING (entity_id)
WHERE arm = 'test' AND amount = 3 AND day >= '2025-04-14'
GROUP BY ALL
HAVING count(*) > 1
