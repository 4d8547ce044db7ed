WITH
-- include plans/sql/app_log.sql
-- include plans/sql/services.sql
dispatch AS (
    SELECT entity_id, services.city, day,
        count(*) FILTER (event_type = 'offered' AND category = 'bike') AS offers_bike,
        count(*) FILTER (event_type = 'offered' AND category = 'auto') AS offers_auto,
        count(*) FILTER (event_type = 'offered' AND category = 'cab') AS offers_cab,
        count(*) FILTER (event_type = 'offered' AND category = 'delivery') AS offers_delivery,
        count(*) FILTER (event_type = 'offered' AND category = 'courier') AS offers_courier,
        count(*) FILTER (event_type != 'offered' AND category = 'bike') AS accepts_bike,
        count(*) FILTER (event_type != 'offered' AND category = 'auto') AS accepts_auto,
        count(*) FILTER (event_type != 'offered' AND category = 'cab') AS accepts_cab,
        count(*) FILTER (event_type != 'offered' AND category = 'delivery') AS accepts_delivery,
        count(*) FILTER (event_type != 'offered' AND category = 'courier') AS accepts_courier
    FROM dispatch_events
    JOIN services USING (service_id)
    WHERE active AND services.city = lower(dispatch_events.city) AND order_id IS NOT NULL
        AND event_type IN ('offered', 'accepted', 'auto_accepted')
    GROUP BY ALL
),
completed AS (
    SELECT DISTINCT order_id, entity_id, lower(order_facts.city) AS city, day,
        lower(category) AS category, service_level
    FROM order_facts
    JOIN service_dim USING (service_id)
    WHERE active AND status = 'completed'
),
served AS (
    SELECT entity_id, city, day,
        count(*) FILTER (category = 'bike') AS orders_bike,
        count(*) FILTER (category = 'auto') AS orders_auto,
        count(*) FILTER (category = 'cab') AS orders_cab,
        count(*) FILTER (category = 'delivery') AS orders_delivery,
        count(*) FILTER (category = 'courier') AS orders_courier,
        list_sort(list_distinct(list(service_level))) AS service_levels
    FROM completed
    WHERE entity_id IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
),
plan_page AS (
    SELECT *, CASE WHEN kind = 'plan_confirmed' THEN lower(props ->> 'plan') END AS plan
    FROM app_log
    WHERE kind IN ('plan_viewed', 'plan_confirmed') AND entity_id IS NOT NULL AND city IS NOT NULL
),
plans AS (
    SELECT entity_id, city, day, count(*) FILTER (kind = 'plan_viewed') AS plan_views,
        count(*) FILTER (kind = 'plan_confirmed') AS confirmations,
        count(*) FILTER (plan = 'per_km') AS confirmed_per_km,
        count(*) FILTER (plan = 'commission') AS confirmed_commission,
        count(*) FILTER (plan = 'subscription') AS confirmed_subscription
    FROM plan_page
    GROUP BY ALL
),
by_city AS (
    SELECT *
    FROM dispatch
    FULL JOIN served USING (entity_id, city, day)
    FULL JOIN plans USING (entity_id, city, day)
),
visits AS (
    SELECT DISTINCT entity_id, day, true AS screen_visited
    FROM app_log
    WHERE kind = 'screen_visit' AND entity_id IS NOT NULL
)
SELECT * FROM by_city FULL JOIN visits USING (entity_id, day)
