dayparts AS (
    SELECT hour,
        CASE
            WHEN hour BETWEEN 6 AND 10 THEN 'morning'
            WHEN hour BETWEEN 11 AND 15 THEN 'afternoon'
            WHEN hour BETWEEN 16 AND 20 THEN 'evening'
            WHEN hour BETWEEN 2 AND 5 THEN 'overnight'
            ELSE 'night'
        END AS part
    FROM range(24) AS clock (hour)
),
