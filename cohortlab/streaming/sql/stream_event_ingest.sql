SELECT day, kind,
    CASE
        WHEN entity_id IS NULL THEN 'no_entity'
        WHEN props IS NULL THEN 'ok'
        WHEN NOT json_valid(props) THEN 'bad_props'
        WHEN json_type(props) = 'OBJECT' THEN 'ok'
        ELSE 'bad_props'
    END AS verdict,
    count(*) AS events,
    count(*) FILTER (loaded_day > day) AS late_events
FROM (SELECT DISTINCT * FROM app_events)
GROUP BY ALL
