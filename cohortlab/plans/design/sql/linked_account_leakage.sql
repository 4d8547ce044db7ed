WITH RECURSIVE
-- include plans/design/sql/steps/account_groups.sql
SELECT list_name AS experiment, group_id, group_size,
    count(DISTINCT entity_id) FILTER (arm = 'test') AS test_entities,
    count(DISTINCT entity_id) FILTER (arm = 'control') AS control_entities
FROM cohort_lists JOIN account_groups USING (entity_id)
WHERE kind = 'experiment'
GROUP BY ALL
HAVING test_entities > 0 AND control_entities > 0
