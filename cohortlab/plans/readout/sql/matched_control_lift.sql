WITH
-- include plans/sql/plan_choice.sql
adoptions AS (
    SELECT entity_id, min(day) AS anchor_day
    FROM app_events
    WHERE kind = 'plan_confirmed'
    GROUP BY entity_id
),
totals AS (
    SELECT entity_id, count(DISTINCT day)::DOUBLE AS days, coalesce(sum(rides), 0)::DOUBLE AS rides,
        coalesce(sum(login_hours), 0)::DOUBLE AS hours,
        coalesce(sum(order_earnings), 0)::DOUBLE AS earnings
    FROM (SELECT DISTINCT entity_id FROM members)
    LEFT JOIN (FROM earnings_daily WHERE day < '2025-01-24' AND rides > 0) USING (entity_id)
    GROUP BY entity_id
),
scaled AS (
    SELECT entity_id, name,
        coalesce(value / nullif(stddev_pop(value) OVER (PARTITION BY name), 0), 0) AS value
    FROM (UNPIVOT totals ON days, rides, hours, earnings)
),
placed AS (
    SELECT entity_id, arm, city, anchor_day, list(value ORDER BY name) AS point
    FROM members
    JOIN scaled USING (entity_id)
    LEFT JOIN adoptions USING (entity_id)
    GROUP BY ALL
),
rivals AS (
    SELECT a.entity_id, a.city, a.anchor_day, c.entity_id AS control_id,
        list_distance(a.point, c.point) AS distance
    FROM placed AS a
    LEFT JOIN placed AS c ON c.city = a.city AND c.arm = 'control' AND c.anchor_day IS NULL
    WHERE a.arm = 'test' AND a.anchor_day BETWEEN '2025-01-24' AND '2025-03-17'
    QUALIFY coalesce(distance <= min(distance) OVER (PARTITION BY a.entity_id, a.city) + 1e-9, true)
),
pairs AS (
    FROM rivals QUALIFY row_number() OVER (PARTITION BY entity_id, city ORDER BY control_id) = 1
),
signed AS (
    SELECT pairs.*, line.entity_id AS owner, if(day < anchor_day, -rides, rides) AS rides,
        if(day < anchor_day, -order_earnings, order_earnings) AS earnings,
        CASE WHEN control_id IS NOT NULL THEN 0 END AS if_matched
    FROM pairs
    LEFT JOIN earnings_daily AS line
        ON line.entity_id IN (pairs.entity_id, control_id) AND day - anchor_day BETWEEN -14 AND 13
)
SELECT entity_id, city, anchor_day, control_id, distance,
    coalesce(sum(rides) FILTER (owner = entity_id), 0)::BIGINT AS rides_change,
    coalesce(sum(rides) FILTER (owner = control_id), max(if_matched))::BIGINT
        AS control_rides_change,
    coalesce(sum(earnings) FILTER (owner = entity_id), 0) AS earnings_change,
    coalesce(sum(earnings) FILTER (owner = control_id), max(if_matched)) AS control_earnings_change
FROM signed
GROUP BY ALL
