WITH
-- include plans/sql/app_log.sql
SELECT event_id, entity_id, day, city, props ->> 'screen' AS screen, props ->> 'source' AS source,
    row_number() OVER (
        PARTITION BY entity_id, day, city ORDER BY epoch_ms DESC, event_id DESC
    ) AS visit_rank
FROM (SELECT DISTINCT * FROM app_log WHERE kind = 'screen_visit' AND entity_id IS NOT NULL)
WHERE day BETWEEN if(city = 'marrowgate', DATE '2025-02-22', DATE '2025-02-26') AND '2025-03-31'
