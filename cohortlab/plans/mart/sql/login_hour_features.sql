WITH
-- include plans/mart/sql/steps/dayparts.sql
slices AS (
    SELECT entity_id, day,
        CASE WHEN quarter_hour SIMILAR TO '[0-9]{4}' THEN quarter_hour[:2]::INTEGER END AS hour,
        if(status IN ('2', '3'), coalesce(duration_ms, 0), 0) / 3600000 AS idle,
        if(status IN ('6', '7', '8', '10'), coalesce(duration_ms, 0), 0) / 3600000 AS riding
    FROM login_slices
    SEMI JOIN (FROM app_events WHERE kind = 'online') USING (entity_id, day)
)
SELECT entity_id, day,
    sum(riding) AS ride_hours,
    sum(idle) AS idle_hours,
    sum(if(part = 'morning', idle, 0)) AS idle_hours_morning,
    sum(if(part = 'afternoon', idle, 0)) AS idle_hours_afternoon,
    sum(if(part = 'evening', idle, 0)) AS idle_hours_evening,
    sum(if(part = 'night', idle, 0)) AS idle_hours_night,
    sum(if(part = 'overnight', idle, 0)) AS idle_hours_overnight,
    sum(idle + riding) AS total_hours,
    sum(if(part = 'morning', idle + riding, 0)) AS total_hours_morning,
    sum(if(part = 'afternoon', idle + riding, 0)) AS total_hours_afternoon,
    sum(if(part = 'evening', idle + riding, 0)) AS total_hours_evening,
    sum(if(part = 'night', idle + riding, 0)) AS total_hours_night,
    sum(if(part = 'overnight', idle + riding, 0)) AS total_hours_overnight
FROM slices LEFT JOIN dayparts USING (hour)
GROUP BY entity_id, day
