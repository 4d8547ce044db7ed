SELECT p.contact, p.entity_id, count(DISTINCT list_name) AS sheets
FROM cohort_lists AS l JOIN entity_profile AS p ON p.contact = trim(l.contact, ' ')
WHERE kind = 'sheet' AND p.contact <> ''
GROUP BY ALL
