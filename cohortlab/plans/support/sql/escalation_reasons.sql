WITH
-- include plans/sql/app_log.sql
-- include plans/support/sql/steps/escalated_calls.sql
reasons AS (
    SELECT props ->> 'outcome' AS outcome, props ->> 'sub_outcome' AS sub_outcome, count(*) AS calls
    FROM escalated_calls
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (ORDER BY calls DESC, outcome NULLS LAST, sub_outcome NULLS LAST)
        AS reason_rank
FROM reasons
