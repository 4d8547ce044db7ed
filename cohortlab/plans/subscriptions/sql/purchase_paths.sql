WITH
-- include plans/sql/purchases.sql
SELECT entity_id, count(*) AS purchases,
    string_agg(rtrim(rtrim(amount::VARCHAR, '0'), '.'), '->' ORDER BY epoch_ms, subscription_id)
        AS price_path,
    string_agg(strftime(day, '%Y%m%d'), '->' ORDER BY epoch_ms, subscription_id) AS day_path
FROM purchases
WHERE amount <> 0
GROUP BY entity_id
