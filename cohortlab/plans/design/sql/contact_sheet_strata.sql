-- The population and strata of design_contact_sheet_experiment. Its arms are drawn at random.
WITH
-- include plans/sql/bike_segments.sql
population AS (
    SELECT entity_id, contact, gig_segment, performance, sum(rides) AS m1, sum(login_hours) AS m2,
        sum(gross - take + total_incentives - tax - spread_plan_fee) AS m3,
        count(DISTINCT day) FILTER (rides > 0) AS m4
    FROM earnings_daily JOIN entity_profile USING (entity_id) JOIN bike_segments USING (entity_id)
    WHERE day BETWEEN '2025-02-08' AND '2025-02-22'
        AND run_date = '2025-02-23' AND consistency = 'sporadic'
        AND contact <> ''
        AND contact IN (SELECT trim(contact, ' ') FROM cohort_lists WHERE kind = 'sheet')
    GROUP BY entity_id, contact, gig_segment, performance
    HAVING m1 > 0
),
-- include plans/design/sql/steps/covariate_buckets.sql
SELECT entity_id, contact,
    concat_ws(
        '-', coalesce(gig_segment, 'NA'), coalesce(performance, 'NA'),
        string_agg(merged_bucket, '-' ORDER BY measure)
    ) AS stratum
FROM buckets JOIN population USING (entity_id)
WHERE q = 3
GROUP BY entity_id, contact, gig_segment, performance
