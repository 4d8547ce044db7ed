-- The population and strata of design_tertile_experiment. Its arms are drawn at random.
WITH
-- include plans/sql/bike_segments.sql
population AS (
    SELECT entity_id, sum(rides) AS m1, sum(login_hours) AS m2,
        sum(gross - take + total_incentives - tax - spread_plan_fee) AS m3,
        count(DISTINCT day) AS m4
    FROM earnings_daily
    WHERE rides > 0 AND day BETWEEN '2025-02-08' AND '2025-02-22' AND entity_id IN (
        SELECT entity_id FROM cohort_lists
        WHERE day = '2025-02-22' AND user_type = 'driver'
            AND regexp_matches(list_name, 'subs.(offer|lapsed)', 's')
    )
    GROUP BY entity_id
),
-- include plans/design/sql/steps/covariate_buckets.sql
SELECT entity_id, contact,
    concat_ws(
        '-', coalesce(gig_segment, 'NA'), coalesce(performance, 'NA'), coalesce(consistency, 'NA'),
        string_agg(bucket, '-' ORDER BY measure)
    ) AS stratum
FROM buckets
LEFT JOIN (FROM bike_segments WHERE run_date = '2025-02-23') USING (entity_id)
LEFT JOIN entity_profile USING (entity_id)
WHERE q = 3
GROUP BY entity_id, contact, gig_segment, performance, consistency
