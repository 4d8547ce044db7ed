levels AS (
    SELECT DISTINCT lower(category) AS category,
        regexp_replace(lower(service_level), '[^a-z0-9]', '', 'g') AS term
    FROM service_dim
),
matched AS (
    SELECT entity_id, list(category) AS categories
    FROM entity_profile
    LEFT JOIN levels
        ON term <> '' AND contains(regexp_replace(lower(service_text), '[^a-z0-9,]', '', 'g'), term)
    GROUP BY entity_id
),
tags AS (
    SELECT entity_id,
        coalesce(array_to_string(
            [c FOR c IN ['cab', 'bike', 'auto', 'delivery', 'courier']
                IF list_contains(categories, c)],
            '_'
        ), '') AS service_tag
    FROM matched
),
