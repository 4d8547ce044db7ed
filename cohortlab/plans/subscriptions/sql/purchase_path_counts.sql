WITH
-- include plans/sql/low_price.sql
-- include plans/sql/purchases.sql
paths AS (
    SELECT arm,
        string_agg(rtrim(rtrim(amount::VARCHAR, '0'), '.'), '->' ORDER BY epoch_ms, subscription_id)
            AS price_path
    FROM members JOIN purchases USING (entity_id)
    WHERE amount <> 0 AND day >= '2025-04-21'
    GROUP BY arm, entity_id
)
SELECT arm, price_path, count(*) AS entities,
    row_number() OVER (PARTITION BY arm ORDER BY count(*) DESC, price_path) AS path_rank
FROM paths
GROUP BY arm, price_path
