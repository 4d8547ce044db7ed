WITH
-- include plans/sql/app_log.sql
SELECT count(*) FILTER (day BETWEEN '2025-01-18' AND '2025-02-05') AS pre_clicks,
    count(*) FILTER (day BETWEEN '2025-02-06' AND '2025-02-24') AS post_clicks
FROM app_log
WHERE kind = 'help_click' AND entity_id IS NOT NULL
    AND lower(props ->> 'service') = 'bike' AND lower(props ->> 'source') = 'faq'
