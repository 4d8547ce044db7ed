WITH
-- include plans/sql/app_log.sql
steps AS (
    SELECT entity_id, kind, city, lower(props ->> 'service') AS service,
        props ->> 'context' AS context, props ->> 'csat' AS csat
    FROM app_log
    WHERE entity_id IS NOT NULL AND context IS DISTINCT FROM ''
),
started AS (
    SELECT city, service, context, count(DISTINCT entity_id) AS entities, count(*) AS starts
    FROM steps WHERE kind = 'bot_start' GROUP BY ALL
),
rated AS (
    SELECT city, service, context, count(*) AS ratings,
        count(*) FILTER (csat = 'satisfied') AS satisfied,
        count(*) FILTER (csat = 'not_satisfied') AS not_satisfied,
        count(*) FILTER (csat = '') AS blank
    FROM (FROM steps WHERE kind = 'bot_rating')
    SEMI JOIN (FROM steps WHERE kind = 'bot_start') USING (entity_id, city, service, context)
    GROUP BY ALL
)
FROM started LEFT JOIN rated USING (city, service, context)
