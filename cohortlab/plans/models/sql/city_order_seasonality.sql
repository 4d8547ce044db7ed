WITH counts AS (
    SELECT lower(city) AS city, day, count(DISTINCT order_id) AS n
    FROM order_facts WHERE status = 'completed' AND city IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM counts GROUP BY city
),
series AS (
    SELECT city, day, coalesce(n, 0) AS orders, isodow(day) AS dow,
        CASE WHEN count(*) OVER w = 7 THEN avg(coalesce(n, 0)) OVER w END AS trend
    FROM calendar LEFT JOIN counts USING (city, day)
    WINDOW w AS (PARTITION BY city ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
effects AS (SELECT city, dow, avg(orders - trend) AS effect FROM series GROUP BY city, dow),
centred AS (
    SELECT city, dow,
        CASE WHEN count(effect) OVER w = 7 THEN effect - avg(effect) OVER w END AS seasonal
    FROM effects
    WINDOW w AS (PARTITION BY city)
)
SELECT city, day, orders, trend, seasonal, orders - trend - seasonal AS remainder
FROM series JOIN centred USING (city, dow)
