WITH
-- include plans/readout/sql/steps/first_confirmations.sql
-- include plans/readout/sql/steps/event_study.sql
offsets AS (
    SELECT unnest(range(-14, 14))::INTEGER AS day_offset
),
watched AS (
    SELECT entity_id, day_offset, anchor_day + day_offset AS day
    FROM anchors, offsets
    WHERE day BETWEEN (SELECT min(day) FROM app_events) AND (SELECT max(day) FROM app_events)
)
SELECT day_offset,
    count(app_days.day) / nullif(count(watched.day), 0) AS opened_share,
    count(n) / nullif(count(watched.day), 0) AS riding_share,
    coalesce(sum(n), 0) / nullif(count(watched.day), 0) AS rides,
    coalesce(sum(ms) FILTER (online), 0) / 3600000 / nullif(count(watched.day), 0) AS hours,
    count(watched.day) AS observed
FROM offsets
LEFT JOIN watched USING (day_offset)
LEFT JOIN (
    app_days LEFT JOIN order_days USING (entity_id, day) LEFT JOIN work_days USING (entity_id, day)
) ON app_days.entity_id = watched.entity_id AND app_days.day = watched.day
GROUP BY day_offset
