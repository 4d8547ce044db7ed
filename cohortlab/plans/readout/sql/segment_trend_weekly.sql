WITH units AS (
    SELECT entity_id, lower(city) AS city, strftime(day, '%G-%V') AS week,
        count(DISTINCT day) AS days, sum(rides) AS ridden,
        coalesce(sum(order_earnings), 0) AS earned, sum(accepted_offers) AS accepts
    FROM earnings_daily
    WHERE rides > 0
    GROUP BY ALL
),
segments AS (
    SELECT entity_id, strftime(run_date, '%G-%V') AS week,
        max_by(performance, list_position(['low', 'mid', 'high', 'top'], performance)) AS best,
        max_by(
            consistency, list_position(['sporadic', 'occasional', 'regular', 'daily'], consistency)
        ) AS steadiest
    FROM segment_snapshots
    WHERE service_mode = 'all' AND dayname(run_date) = 'Sunday'
    GROUP BY ALL
)
SELECT grouping(city) = 1 AS all_cities, city, week,
    coalesce(best, 'NA') AS performance, coalesce(steadiest, 'NA') AS consistency,
    count(DISTINCT entity_id) AS entities,
    avg(days) AS active_days,
    avg(ridden / days) AS rides_per_day,
    avg(earned / days) AS earnings_per_day,
    avg(coalesce(ridden / nullif(accepts, 0), 0)) AS rides_per_accept
FROM units LEFT JOIN segments USING (entity_id, week)
GROUP BY week, best, steadiest, ROLLUP (city)
