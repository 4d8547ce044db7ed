WITH anchors AS (
    SELECT entity_id, min(day) AS anchor_day
    FROM app_events WHERE kind = 'plan_confirmed' GROUP BY entity_id
),
open_days AS (SELECT DISTINCT entity_id, day FROM app_events WHERE kind = 'app_open'),
order_days AS (
    SELECT entity_id, day, count(DISTINCT order_id) AS n
    FROM order_facts WHERE status = 'completed' AND is_fraud IS NOT TRUE GROUP BY entity_id, day
),
pay_days AS (
    SELECT entity_id, day, sum(gross - take + total_incentives - tax - spread_plan_fee) AS net
    FROM earnings_daily GROUP BY entity_id, day
)
SELECT entity_id, if(day < anchor_day, 'pre', 'post') AS period, anchor_day,
    count(*) AS opened_days, count(n) AS ride_days,
    coalesce(sum(n), 0)::BIGINT AS rides, coalesce(sum(net), 0) AS earnings
FROM anchors
JOIN open_days USING (entity_id)
LEFT JOIN order_days USING (entity_id, day)
LEFT JOIN pay_days USING (entity_id, day)
WHERE day - anchor_day BETWEEN -14 AND 13
GROUP BY ALL
