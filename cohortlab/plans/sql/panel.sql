-- include plans/sql/services.sql
-- include plans/sql/open_days.sql
passenger AS (FROM services WHERE active AND service_group = 'passenger'),
online_days AS (SELECT DISTINCT entity_id, day, true AS seen FROM app_events WHERE kind = 'online'),
offer_days AS (
    SELECT entity_id, day,
        bool_or(event_type = 'offered') AS offered, bool_or(event_type = 'accepted') AS accepted
    FROM dispatch_events AS d
    JOIN passenger AS p ON p.service_id = d.service_id AND p.city = lower(d.city)
    WHERE order_id IS NOT NULL
    GROUP BY entity_id, day
),
ride_days AS (
    SELECT entity_id, day, count(DISTINCT order_id) AS n
    FROM order_facts JOIN passenger USING (service_id)
    WHERE status = 'completed' AND is_fraud IS NOT TRUE
    GROUP BY entity_id, day
),
work_days AS (
    SELECT entity_id, day, sum(duration_ms) AS ms
    FROM login_slices JOIN online_days USING (entity_id, day)
    WHERE status IN ('2', '3', '6', '7', '8', '10')
    GROUP BY entity_id, day
),
pay_days AS (
    SELECT entity_id, day, sum(special_incentives) AS special,
        sum(gross - take + total_incentives - tax - spread_plan_fee) AS net
    FROM earnings_daily
    GROUP BY entity_id, day
),
panel AS (
    SELECT entity_id, day, city, app_opens,
        seen IS TRUE AS online,
        offer_days.offered IS TRUE AS offered,
        offer_days.accepted IS TRUE AS accepted,
        n IS NOT NULL AS completed,
        coalesce(n, 0) AS rides,
        coalesce(ms, 0) / 3600000 AS hours,
        coalesce(net, 0)::DOUBLE AS earnings,
        coalesce(special, 0)::DOUBLE AS incentives
    FROM open_days
    SEMI JOIN (FROM entity_profile WHERE activated IS NOT NULL) USING (entity_id)
    LEFT JOIN online_days USING (entity_id, day)
    LEFT JOIN offer_days USING (entity_id, day)
    LEFT JOIN ride_days USING (entity_id, day)
    LEFT JOIN work_days USING (entity_id, day)
    LEFT JOIN pay_days USING (entity_id, day)
),
