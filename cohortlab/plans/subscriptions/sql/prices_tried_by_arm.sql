WITH
-- include plans/sql/low_price.sql
-- include plans/sql/purchases.sql
tried AS (
    SELECT arm, count(DISTINCT amount) AS distinct_prices
    FROM members JOIN purchases USING (entity_id)
    WHERE amount > 0 AND day BETWEEN '2025-04-21' AND '2025-04-27'
    GROUP BY arm, entity_id
)
SELECT arm, distinct_prices, count(*) AS buyers FROM tried GROUP BY ALL
