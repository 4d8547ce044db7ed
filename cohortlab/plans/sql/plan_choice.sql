uploads AS (
    SELECT * REPLACE (lower(city) AS city) FROM cohort_lists WHERE list_name = 'exp_plan_choice'
),
members AS (
    SELECT DISTINCT entity_id, arm, city
    FROM uploads
    WHERE entity_id IS NOT NULL AND arm IS NOT NULL AND city IS NOT NULL
),
