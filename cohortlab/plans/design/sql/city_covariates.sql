-- All the totals whose percentiles approx_covariate_edges estimates.
WITH totals AS (
    SELECT lower(city) AS city,
        coalesce(sum(COLUMNS(['rides', 'login_hours', 'order_earnings'])), 0)::DOUBLE
    FROM earnings_daily
    GROUP BY entity_id, lower(city)
    HAVING sum(rides) > 0
)
SELECT city, measure, list(total) AS totals
FROM (UNPIVOT totals ON rides, login_hours, order_earnings INTO NAME measure VALUE total)
GROUP BY city, measure
