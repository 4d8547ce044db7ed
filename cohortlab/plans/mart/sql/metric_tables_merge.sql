WITH
-- include plans/mart/sql/steps/tags.sql
counted AS (
    SELECT entity_id, city, day, kind AS metric FROM app_events
    WHERE kind IN ('app_open', 'online', 'offline', 'plan_viewed', 'plan_confirmed')
    UNION ALL
    SELECT entity_id, city, day, event_type FROM dispatch_events
    WHERE event_type IN ('offered', 'accepted', 'busy')
    UNION ALL
    SELECT entity_id, city, day, status FROM (SELECT DISTINCT * FROM order_facts)
    WHERE status = 'completed'
),
by_city AS (
    SELECT entity_id, lower(city) AS city, day,
        nullif(count(*) FILTER (metric = 'app_open'), 0) AS app_open,
        nullif(count(*) FILTER (metric = 'online'), 0) AS online,
        nullif(count(*) FILTER (metric = 'offline'), 0) AS offline,
        nullif(count(*) FILTER (metric = 'plan_viewed'), 0) AS plan_viewed,
        nullif(count(*) FILTER (metric = 'plan_confirmed'), 0) AS plan_confirmed,
        nullif(count(*) FILTER (metric = 'offered'), 0) AS offered,
        nullif(count(*) FILTER (metric = 'accepted'), 0) AS accepted,
        nullif(count(*) FILTER (metric = 'busy'), 0) AS busy,
        nullif(count(*) FILTER (metric = 'completed'), 0) AS completed
    FROM counted
    WHERE entity_id IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
),
visits AS (
    SELECT entity_id, day, count(*) AS screen_visit
    FROM app_events WHERE kind = 'screen_visit' AND entity_id IS NOT NULL GROUP BY ALL
),
logins AS (
    SELECT entity_id, day, coalesce(sum(duration_ms), 0)::BIGINT AS login_ms
    FROM login_slices GROUP BY ALL
)
SELECT entity_id, city, day, service_tag, app_open, online, offline, plan_viewed, plan_confirmed,
    offered, accepted, busy, completed, screen_visit, login_ms
FROM by_city
FULL JOIN visits USING (entity_id, day)
FULL JOIN logins USING (entity_id, day)
LEFT JOIN tags USING (entity_id)
