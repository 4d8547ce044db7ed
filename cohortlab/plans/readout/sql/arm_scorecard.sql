WITH
-- include plans/sql/low_price.sql
amounts AS (
    UNPIVOT (
        SELECT arm, period, rides, login_hours, gross, order_earnings, margin, plan_orders
        FROM members
        JOIN earnings_daily USING (entity_id)
        JOIN periods ON day BETWEEN first_day AND last_day
    )
    ON COLUMNS(* EXCLUDE (arm, period)) INTO NAME measure VALUE amount
),
measures AS (
    SELECT
        unnest(['rides', 'login_hours', 'gross', 'order_earnings', 'margin', 'plan_orders'])
            AS measure,
        nullif(count(*) FILTER (arm = 'test'), 0) AS tests,
        nullif(count(*) FILTER (arm = 'control'), 0) AS controls
    FROM members
)
SELECT measure,
    sum(if(arm = 'test' AND period = 'pre', amount, 0)) / tests AS test_pre,
    sum(if(arm = 'test' AND period = 'post', amount, 0)) / tests AS test_post,
    sum(if(arm = 'control' AND period = 'pre', amount, 0)) / controls AS control_pre,
    sum(if(arm = 'control' AND period = 'post', amount, 0)) / controls AS control_post,
    (test_post - test_pre) - (control_post - control_pre) AS effect
FROM measures LEFT JOIN amounts USING (measure)
GROUP BY measure, tests, controls
