WITH
-- include plans/sql/plan_choice.sql
strata AS (
    SELECT city, performance, consistency,
        count(DISTINCT entity_id) FILTER (arm = 'test') AS test_n,
        count(DISTINCT entity_id) FILTER (arm = 'control') AS control_n
    FROM uploads
    GROUP BY ALL
    HAVING test_n + control_n > 0
)
SELECT *,
    test_n / nullif(sum(test_n) OVER (), 0) AS test_share,
    control_n / nullif(sum(control_n) OVER (), 0) AS control_share,
    round_even(100 * test_n / (test_n + control_n), 0) / 100 AS test_ratio
FROM strata
