WITH
-- include plans/sql/app_log.sql
steps AS (
    SELECT entity_id, day, kind, props ->> 'csat' AS csat,
        if(kind IN ('bot_start', 'bot_rating'), 'bot', 'call') AS channel
    FROM app_log
    WHERE entity_id IS NOT NULL AND (channel = 'call' OR (props ->> 'context') = 'plans')
),
contacted AS (
    SELECT channel, day, count(*) AS contacts, count(DISTINCT entity_id) AS contacters
    FROM steps WHERE kind IN ('bot_start', 'call_request') GROUP BY ALL
),
rated AS (
    SELECT channel, day, count(*) AS ratings, count(DISTINCT entity_id) AS raters,
        count(*) FILTER (csat = 'satisfied') AS satisfied,
        count(*) FILTER (csat = 'not_satisfied') AS not_satisfied,
        count(*) FILTER (csat = '') AS blank
    FROM steps WHERE kind IN ('bot_rating', 'bot_escalation') GROUP BY ALL
)
FROM contacted LEFT JOIN rated USING (channel, day)
