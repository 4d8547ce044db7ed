-- Totals around anchors (entity_id, anchor_day, period_days, active_from), with earnings from paid.
order_days AS (
    SELECT entity_id, day, count(DISTINCT order_id) AS n
    FROM order_facts WHERE status = 'completed' GROUP BY entity_id, day
),
hour_days AS (SELECT entity_id, day, sum(login_hours) AS hours FROM earnings_daily GROUP BY ALL),
pay_days AS (
    SELECT entity_id, day, sum(amount) AS pay
    FROM paid WHERE txn_type IN ('order', 'incentive') GROUP BY ALL
),
active_days AS (
    SELECT *, day - anchor_day BETWEEN -period_days AND -1 AS pre,
        day - anchor_day BETWEEN 0 AND period_days - 1 AS post
    FROM anchors
    JOIN order_days USING (entity_id)
    LEFT JOIN hour_days USING (entity_id, day)
    LEFT JOIN pay_days USING (entity_id, day)
),
entity_lift AS (
    SELECT entity_id,
        coalesce(sum(n) FILTER (pre), 0) AS orders_pre,
        coalesce(sum(n) FILTER (post), 0) AS orders_post,
        orders_post - orders_pre AS orders_change,
        count(*) FILTER (pre) AS days_pre,
        count(*) FILTER (post) AS days_post,
        days_post - days_pre AS days_change,
        coalesce(sum(hours) FILTER (pre), 0) AS hours_pre,
        coalesce(sum(hours) FILTER (post), 0) AS hours_post,
        hours_post - hours_pre AS hours_change,
        coalesce(sum(pay) FILTER (pre), 0) AS earnings_pre,
        coalesce(sum(pay) FILTER (post), 0) AS earnings_post,
        earnings_post - earnings_pre AS earnings_change
    FROM active_days
    GROUP BY entity_id
    HAVING bool_or(day BETWEEN active_from AND '2025-02-24')
),
