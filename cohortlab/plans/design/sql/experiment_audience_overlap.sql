WITH
-- include plans/sql/plan_choice.sql
entries AS (
    SELECT entity_id, list_name AS audience, day AS audience_day
    FROM cohort_lists
    WHERE day >= '2025-01-10' AND kind = 'custom' AND user_type = 'driver' AND active
        AND contains(list_name, 'subs')
)
SELECT DISTINCT entity_id, city, audience, audience_day
FROM uploads LEFT JOIN entries USING (entity_id)
WHERE arm = 'test' AND entity_id IS NOT NULL
