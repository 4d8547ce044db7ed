SELECT DISTINCT entity_id
FROM cohort_lists
WHERE day >= '2025-01-18' AND kind = 'custom' AND user_type = 'driver' AND active
    AND entity_id IS NOT NULL
    AND (list_name = 'low_price_test' OR regexp_matches(list_name, 'subs.offer', 's'))
