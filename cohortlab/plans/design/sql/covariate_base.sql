WITH
-- include plans/sql/bike_segments.sql
totals AS (
    SELECT entity_id,
        sum(rides)::BIGINT AS rides,
        coalesce(sum(login_hours), 0) AS hours,
        coalesce(sum(gross - take + total_incentives - tax - spread_plan_fee), 0) AS earnings,
        coalesce(sum(total_incentives), 0) AS incentives,
        count(DISTINCT day) FILTER (rides > 0) AS active_days
    FROM earnings_daily
    GROUP BY entity_id
),
latest AS (
    FROM bike_segments QUALIFY run_date = max(run_date) OVER (PARTITION BY entity_id)
)
SELECT totals.*, performance, consistency, gig_segment, contact
FROM totals LEFT JOIN latest USING (entity_id) LEFT JOIN entity_profile USING (entity_id)
WHERE rides > 0
