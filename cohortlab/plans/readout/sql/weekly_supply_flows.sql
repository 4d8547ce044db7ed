WITH active AS (
    SELECT DISTINCT entity_id, lower(city) AS city, date_trunc('week', day)::DATE AS week
    FROM order_facts
    WHERE status = 'completed' AND entity_id IS NOT NULL
),
around AS (
    SELECT entity_id, own.city, own.week,
        bool_or(other.week = own.week - 7 AND other.city IS NOT DISTINCT FROM own.city) AS was_here,
        bool_or(other.week = own.week + 7 AND other.city IS NOT DISTINCT FROM own.city) AS stays,
        bool_or(other.week = own.week - 7) AS was_active,
        bool_or(other.week = own.week + 7) AS stays_active,
        bool_or(other.week < own.week) AS known
    FROM active AS own JOIN active AS other USING (entity_id)
    GROUP BY ALL
),
flows AS (
    SELECT city, week AS week_start,
        CASE
            WHEN was_here THEN 'retained'
            WHEN was_active THEN 'moved_in'
            WHEN known THEN 'returned'
            ELSE 'first_seen'
        END AS flow
    FROM around
    UNION ALL
    SELECT city, week + 7, if(stays_active, 'moved_out', 'lapsed') FROM around WHERE NOT stays
)
SELECT city, week_start,
    count(*) FILTER (flow NOT IN ('moved_out', 'lapsed')) AS active,
    count(*) FILTER (flow = 'retained') AS retained,
    count(*) FILTER (flow = 'moved_in') AS moved_in,
    count(*) FILTER (flow = 'returned') AS returned,
    count(*) FILTER (flow = 'first_seen') AS first_seen,
    count(*) FILTER (flow = 'moved_out') AS moved_out,
    count(*) FILTER (flow = 'lapsed') AS lapsed
FROM flows
WHERE week_start <= (SELECT max(day) FROM order_facts)
GROUP BY ALL
