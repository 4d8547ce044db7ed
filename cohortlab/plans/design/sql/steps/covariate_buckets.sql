-- The buckets of the covariates m1 to m4 of population.
totals AS (
    UNPIVOT (SELECT entity_id, coalesce(COLUMNS('^m[1-4]$'), 0)::DECIMAL(22, 2) FROM population)
    ON m1, m2, m3, m4 INTO NAME measure VALUE total
),
-- include plans/design/sql/steps/buckets.sql
