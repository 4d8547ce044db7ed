WITH
-- include plans/sql/services.sql
work AS (
    SELECT order_id AS id, true AS ride, entity_id, lower(city) AS city, day, hour, service_id
    FROM order_facts
    WHERE status = 'completed'
    UNION
    SELECT event_id::TEXT, false, entity_id, lower(city), day, hour, service_id
    FROM dispatch_events
    WHERE event_type = 'accepted'
),
daily AS (
    SELECT entity_id, category AS service, work.city, day,
        count(*) FILTER (ride) AS ridden,
        count(*) FILTER (NOT ride) AS accepted,
        count(*) FILTER (ride AND hour BETWEEN 6 AND 10) AS rides_morning,
        count(*) FILTER (ride AND hour BETWEEN 11 AND 15) AS rides_afternoon,
        count(*) FILTER (ride AND hour BETWEEN 16 AND 20) AS rides_evening,
        count(*) FILTER (ride AND hour IN (21, 22, 23, 0, 1, 2, 3, 4, 5)) AS rides_rest,
        count(*) FILTER (NOT ride AND hour BETWEEN 6 AND 10) AS accepts_morning,
        count(*) FILTER (NOT ride AND hour BETWEEN 11 AND 15) AS accepts_afternoon,
        count(*) FILTER (NOT ride AND hour BETWEEN 16 AND 20) AS accepts_evening,
        count(*) FILTER (NOT ride AND hour IN (21, 22, 23, 0, 1, 2, 3, 4, 5)) AS accepts_rest
    FROM work JOIN services USING (service_id)
    WHERE entity_id IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
),
earnings AS (
    SELECT entity_id, service, day, sum(amount) AS earned
    FROM ledger_txns
    WHERE txn_type = 'order' AND status = 'success'
    GROUP BY ALL
),
units AS (
    SELECT entity_id, service, city, date_trunc('week', day)::DATE AS week_start, count(*) AS days,
        sum(COLUMNS('^(ridden|accepted|earned|rides_.*|accepts_.*)$'))
    FROM daily LEFT JOIN earnings USING (entity_id, service, day)
    WHERE daily.ridden > 0
    GROUP BY ALL
),
segments AS (
    SELECT DISTINCT entity_id, service, run_date - 6 AS week_start, performance, consistency
    FROM segment_snapshots
    WHERE service_mode = 'all'
)
SELECT service, city, week_start,
    coalesce(nullif(performance, 'unranked'), 'NA') AS performance,
    coalesce(nullif(consistency, 'unranked'), 'NA') AS consistency,
    count(*) AS entities,
    avg(days) AS active_days,
    avg(ridden / days) AS rides_per_day,
    avg(coalesce(earned, 0) / days) AS earnings_per_day,
    avg(coalesce(ridden / nullif(accepted, 0), 0)) AS rides_per_accept,
    sum(COLUMNS('^(rides|accepts)_'))::BIGINT
FROM units LEFT JOIN segments USING (entity_id, service, week_start)
GROUP BY ALL
