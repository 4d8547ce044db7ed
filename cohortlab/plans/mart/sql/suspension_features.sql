WITH
-- include plans/sql/app_log.sql
suspensions AS (
    SELECT entity_id, day, try_cast(props ->> 'duration_s' AS DOUBLE) AS s,
        props ->> 'services' AS listed, props ->> 'source' AS origin, props ->> 'reason' AS why
    FROM app_log
    WHERE kind = 'suspension' AND entity_id IS NOT NULL
)
SELECT entity_id, day,
    sum(s) / 86400 AS suspended_days,
    count(*) FILTER (s < 3600) AS under_1h,
    count(*) FILTER (s >= 3600 AND s < 14400) AS under_4h,
    count(*) FILTER (s BETWEEN 14400 AND 86400) AS up_to_1d,
    count(*) FILTER (s > 86400 AND s <= 2592000) AS up_to_30d,
    count(*) FILTER (s > 2592000) AS over_30d,
    count(*) FILTER (listed ILIKE '%bike%') AS bike,
    count(*) FILTER (origin = 'quality' AND why IN ('off_app_ride', 'abandoned_rides')) AS quality,
    count(*) FILTER (origin = 'escalation') AS escalated,
    count(*) FILTER (
        origin = 'escalation' AND regexp_matches(why, 'rash|harass|abuse|assault|drunk', 'i')
    ) AS severe,
    count(*) FILTER (origin = 'loyalty' AND why = 'customer_cancels') AS loyalty,
    count(*) FILTER (origin = 'billing' AND why = '') AS billing
FROM suspensions
GROUP BY entity_id, day
