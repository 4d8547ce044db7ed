-- Each entity's app-open days, in the city with most opens.
open_days AS (
    SELECT entity_id, day, sum(n)::BIGINT AS app_opens,
        first(city ORDER BY city IS NULL, n DESC, city) AS city
    FROM (
        SELECT entity_id, day, lower(city) AS city, count(*) AS n
        FROM app_events WHERE kind = 'app_open' GROUP BY ALL
    )
    GROUP BY entity_id, day
),
