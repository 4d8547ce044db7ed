WITH
-- include plans/mart/sql/steps/dayparts.sql
timed AS (
    SELECT entity_id, day, kind, part
    FROM app_events LEFT JOIN dayparts USING (hour)
    WHERE kind IN ('app_open', 'online', 'offline') AND entity_id IS NOT NULL
)
SELECT entity_id, day,
    count(*) FILTER (kind = 'app_open') AS opens,
    count(*) FILTER (kind = 'app_open' AND part = 'morning') AS opens_morning,
    count(*) FILTER (kind = 'app_open' AND part = 'afternoon') AS opens_afternoon,
    count(*) FILTER (kind = 'app_open' AND part = 'evening') AS opens_evening,
    count(*) FILTER (kind = 'app_open' AND part = 'night') AS opens_night,
    count(*) FILTER (kind = 'app_open' AND part = 'overnight') AS opens_overnight,
    count(*) FILTER (kind = 'online') AS onlines,
    count(*) FILTER (kind = 'online' AND part = 'morning') AS onlines_morning,
    count(*) FILTER (kind = 'online' AND part = 'afternoon') AS onlines_afternoon,
    count(*) FILTER (kind = 'online' AND part = 'evening') AS onlines_evening,
    count(*) FILTER (kind = 'online' AND part = 'night') AS onlines_night,
    count(*) FILTER (kind = 'online' AND part = 'overnight') AS onlines_overnight,
    count(*) FILTER (kind = 'offline') AS offlines,
    count(*) FILTER (kind = 'offline' AND part = 'morning') AS offlines_morning,
    count(*) FILTER (kind = 'offline' AND part = 'afternoon') AS offlines_afternoon,
    count(*) FILTER (kind = 'offline' AND part = 'evening') AS offlines_evening,
    count(*) FILTER (kind = 'offline' AND part = 'night') AS offlines_night,
    count(*) FILTER (kind = 'offline' AND part = 'overnight') AS offlines_overnight
FROM timed
GROUP BY entity_id, day
