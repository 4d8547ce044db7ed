-- Totals per period around anchors (entity_id, arm, city, anchor_day), and their means.
app_days AS (
    SELECT entity_id, day, bool_or(kind = 'online') AS online
    FROM app_events GROUP BY entity_id, day HAVING bool_or(kind = 'app_open')
),
offer_days AS (
    SELECT entity_id, day,
        bool_or(event_type = 'offered') AS offered, bool_or(event_type = 'accepted') AS accepted
    FROM dispatch_events GROUP BY entity_id, day
),
order_days AS (
    SELECT entity_id, day, count(DISTINCT order_id) AS n
    FROM order_facts WHERE status = 'completed' AND is_fraud IS NOT TRUE GROUP BY entity_id, day
),
work_days AS (
    SELECT entity_id, day, sum(duration_ms) AS ms
    FROM login_slices WHERE status IN ('2', '3', '6', '7', '8', '10') GROUP BY entity_id, day
),
period_totals AS (
    SELECT entity_id, arm, city, if(day < anchor_day, 'pre', 'post') AS period,
        count(*) AS opened_days,
        count(*) FILTER (online) AS online_days,
        count(*) FILTER (offered) AS offered_days,
        count(*) FILTER (accepted) AS accepted_days,
        count(n) AS ride_days,
        coalesce(sum(n), 0) AS rides,
        coalesce(sum(ms) FILTER (online), 0) / 3600000 AS hours,
        rides / greatest(ride_days, 1) AS rides_per_day,
        hours / greatest(ride_days, 1) AS hours_per_day
    FROM anchors
    JOIN app_days USING (entity_id)
    LEFT JOIN offer_days USING (entity_id, day)
    LEFT JOIN order_days USING (entity_id, day)
    LEFT JOIN work_days USING (entity_id, day)
    WHERE day - anchor_day BETWEEN -14 AND 13
    GROUP BY entity_id, arm, city, period
),
study AS (
    SELECT arm, city, period, count(*) AS entities,
        avg(COLUMNS(* EXCLUDE (entity_id, arm, city, period)))
    FROM period_totals
    GROUP BY arm, city, period
),
