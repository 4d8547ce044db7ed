WITH plans AS (
    SELECT entity_id, arm FROM cohort_lists
    WHERE list_name = 'exp_low_price' AND arm IN ('test', 'control')
),
deployments AS (
    SELECT entity_id, replace(list_name, 'low_price_', '') AS arm FROM cohort_lists
    WHERE list_name IN ('low_price_test', 'low_price_control') AND day = '2025-04-18'
)
SELECT coalesce(plans.arm, 'none') AS planned, coalesce(deployments.arm, 'none') AS deployed,
    count(DISTINCT entity_id) AS entities
FROM plans FULL JOIN deployments USING (entity_id)
WHERE entity_id IS NOT NULL
GROUP BY ALL
