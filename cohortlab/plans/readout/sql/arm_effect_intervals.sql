WITH
-- include plans/sql/low_price.sql
signed AS (
    SELECT *, if(period = 'post', 1, -1) AS direction
    FROM earnings_daily JOIN periods ON day BETWEEN first_day AND last_day
),
changes AS (
    UNPIVOT (
        SELECT arm, coalesce(sum(direction * COLUMNS(
            ['rides', 'login_hours', 'gross', 'order_earnings', 'margin', 'plan_orders']
        )), 0)::DOUBLE
        FROM members LEFT JOIN signed USING (entity_id)
        GROUP BY arm, entity_id
    )
    ON COLUMNS(* EXCLUDE arm) INTO NAME measure VALUE change
),
arms AS (
    SELECT measure, arm, avg(change) AS mean, var_samp(change) / count(*) AS noise
    FROM changes GROUP BY measure, arm
),
measures AS (
    SELECT unnest(['rides', 'login_hours', 'gross', 'order_earnings', 'margin', 'plan_orders'])
        AS measure
)
SELECT measure, t.mean - c.mean AS effect, sqrt(t.noise + c.noise) AS std_error,
    effect - 1.959963984540054 * std_error AS effect_low,
    effect + 1.959963984540054 * std_error AS effect_high
FROM measures
LEFT JOIN (FROM arms WHERE arm = 'test') AS t USING (measure)
LEFT JOIN (FROM arms WHERE arm = 'control') AS c USING (measure)
