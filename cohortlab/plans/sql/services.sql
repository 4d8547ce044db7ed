services AS (
    SELECT DISTINCT service_id, lower(city) AS city, lower(category) AS category, active,
        CASE
            WHEN lower(category) IN ('bike', 'auto', 'cab') THEN 'passenger'
            WHEN lower(category) IN ('delivery', 'courier') THEN 'delivery'
        END AS service_group
    FROM service_dim
),
