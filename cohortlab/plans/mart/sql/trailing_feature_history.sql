WITH daily AS (
    SELECT entity_id, day AS worked, coalesce(bool_or(rides > 0), false) AS active,
        coalesce(sum(rides), 0) AS rides, coalesce(sum(login_hours), 0) AS hours,
        coalesce(sum(order_earnings), 0) AS earnings
    FROM earnings_daily
    GROUP BY ALL
),
features AS (
    SELECT entity_id, worked + ago::INT AS day,
        count(*) FILTER (active AND ago <= 7) AS active_days_7,
        sum(if(ago <= 7, rides, 0))::BIGINT AS rides_7,
        sum(if(ago <= 7, hours, 0))::DECIMAL(22, 2) AS hours_7,
        sum(if(ago <= 7, earnings, 0))::DECIMAL(22, 2) AS earnings_7,
        count(*) FILTER (active) AS active_days_28,
        sum(rides)::BIGINT AS rides_28,
        sum(hours)::DECIMAL(22, 2) AS hours_28,
        sum(earnings)::DECIMAL(22, 2) AS earnings_28,
        (min(ago) FILTER (active))::INT AS days_since_active
    FROM (SELECT *, unnest(range(1, 29)) AS ago FROM daily)
    GROUP BY ALL
),
runs AS (
    SELECT DISTINCT entity_id, run_date, performance, consistency
    FROM segment_snapshots
    WHERE service = 'bike' AND service_mode = 'all'
)
SELECT features.*, performance, consistency
FROM features ASOF LEFT JOIN runs ON features.entity_id = runs.entity_id AND day > run_date
WHERE active_days_28 > 0 AND day <= (SELECT max(worked) FROM daily)
