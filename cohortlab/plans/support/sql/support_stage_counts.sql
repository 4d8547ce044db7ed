WITH
-- include plans/sql/app_log.sql
SELECT day, count(*) FILTER (kind = 'bot_start') AS starts,
    nullif(count(*) FILTER (kind = 'bot_rating'), 0) AS ratings,
    nullif(count(*) FILTER (kind = 'bot_escalation'), 0) AS escalations
FROM app_log
WHERE (props ->> 'context') = 'plans'
GROUP BY day
HAVING starts > 0
