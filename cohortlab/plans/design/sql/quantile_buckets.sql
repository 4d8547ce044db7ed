WITH totals AS (
    UNPIVOT (
        SELECT entity_id, coalesce(
            sum(COLUMNS(['rides', 'login_hours', 'order_earnings', 'total_incentives'])), 0
        )::DECIMAL(22, 2)
        FROM earnings_daily
        GROUP BY entity_id
    )
    ON COLUMNS(* EXCLUDE entity_id) INTO NAME measure VALUE total
),
-- include plans/design/sql/steps/buckets.sql
SELECT entity_id, measure, total,
    max(merged_bucket) FILTER (q = 3 AND NOT constant)::INTEGER AS tertile,
    max(merged_bucket) FILTER (q = 4 AND NOT constant)::INTEGER AS quartile
FROM buckets
GROUP BY entity_id, measure, total
