WITH
-- include plans/sql/purchases.sql
per_day AS (
    SELECT count(DISTINCT amount) AS distinct_prices, count(*) AS purchases, entity_id
    FROM purchases WHERE amount > 0 GROUP BY entity_id, day
),
cells AS (
    SELECT DISTINCT distinct_prices,
        unnest((SELECT list(DISTINCT purchases) FROM per_day)) AS purchases
    FROM per_day
)
SELECT distinct_prices, purchases, count(entity_id) AS entity_days
FROM cells LEFT JOIN per_day USING (distinct_prices, purchases)
GROUP BY ALL
