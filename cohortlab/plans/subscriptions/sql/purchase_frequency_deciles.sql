WITH
-- include plans/sql/purchases.sql
paid AS (FROM purchases WHERE amount > 0),
counts (grain, n) AS (
    SELECT 'entity', count(*) FROM paid GROUP BY entity_id
    UNION ALL SELECT 'entity_day', count(*) FROM paid GROUP BY entity_id, day
    UNION ALL SELECT 'entity_day_price', count(*) FROM paid GROUP BY entity_id, day, amount
)
SELECT grain, count(*) AS units, avg(n) AS mean_n, stddev_samp(n) AS stddev_n,
    min(n) AS min_n, max(n) AS max_n,
    quantile_cont(n, 0.1) AS p10, quantile_cont(n, 0.2) AS p20, quantile_cont(n, 0.3) AS p30,
    quantile_cont(n, 0.4) AS p40, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.6) AS p60,
    quantile_cont(n, 0.7) AS p70, quantile_cont(n, 0.8) AS p80, quantile_cont(n, 0.9) AS p90
FROM counts
GROUP BY grain
