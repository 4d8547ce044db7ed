-- The population and strata of design_quartile_experiment. Its arms are drawn at random.
WITH
-- include plans/sql/bike_segments.sql
latest AS (
    FROM bike_segments
    WHERE run_date BETWEEN '2025-01-09' AND '2025-01-15'
    QUALIFY run_date = max(run_date) OVER (PARTITION BY entity_id)
),
population AS (
    SELECT entity_id, sum(login_hours) AS m1, sum(rides) AS m2,
        sum(coalesce(order_earnings, 0) + coalesce(total_incentives, 0)) AS m3,
        count(DISTINCT day) FILTER (order_earnings > 0) AS m4,
        dense_rank() OVER (ORDER BY performance) - 1 AS performance_code,
        if(consistency IS NULL, 0, dense_rank() OVER (ORDER BY consistency NULLS LAST)) - 1
            AS consistency_code
    FROM earnings_daily JOIN latest USING (entity_id)
    WHERE day BETWEEN '2025-02-01' AND '2025-02-16' AND performance IS NOT NULL
    GROUP BY entity_id, performance, consistency
    HAVING m2 > 0
),
-- include plans/design/sql/steps/covariate_buckets.sql
strata AS (
    SELECT entity_id,
        concat_ws(
            '-', string_agg(if(constant, -1, merged_bucket), '-' ORDER BY measure),
            performance_code, consistency_code
        ) AS stratum
    FROM buckets JOIN population USING (entity_id)
    WHERE q = 4
    GROUP BY entity_id, performance_code, consistency_code
)
SELECT entity_id, contact, stratum
FROM strata LEFT JOIN entity_profile USING (entity_id)
QUALIFY count(*) OVER (PARTITION BY stratum) > 1
