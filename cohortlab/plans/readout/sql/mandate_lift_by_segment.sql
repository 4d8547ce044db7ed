WITH
-- include plans/sql/mandates.sql
-- include plans/sql/bike_segments.sql
anchors AS (
    SELECT entity_id, created AS anchor_day, 29 AS period_days, DATE '2024-09-01' AS active_from
    FROM mandates
    WHERE day BETWEEN '2024-10-01' AND '2025-01-26'
    QUALIFY status = 'active' AND created IS NOT NULL AND row_number() OVER (
        PARTITION BY entity_id ORDER BY day DESC, epoch_ms DESC, event_id DESC
    ) = 1
),
paid AS (FROM ledger_txns),
-- include plans/readout/sql/steps/lift.sql
SELECT grouping(performance) = 1 AS overall, performance, consistency, gig_segment,
    count(*) AS entities, avg(COLUMNS('_(pre|post|change)$'))
FROM entity_lift LEFT JOIN (FROM bike_segments WHERE run_date = '2025-02-25') USING (entity_id)
GROUP BY GROUPING SETS ((performance, consistency, gig_segment), ())
HAVING entities > 0
