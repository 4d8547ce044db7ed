members AS (
    SELECT DISTINCT entity_id, arm
    FROM cohort_lists
    WHERE list_name = 'exp_low_price' AND entity_id IS NOT NULL AND arm IS NOT NULL
),
periods (period, first_day, last_day) AS (
    VALUES ('pre', DATE '2025-04-14', DATE '2025-04-20'),
        ('post', DATE '2025-04-21', DATE '2025-04-27')
),
