WITH
-- include plans/sql/low_price.sql
-- include plans/sql/app_log.sql
SELECT arm, props ->> 'source' AS source,
    nullif(count(DISTINCT entity_id) FILTER (period = 'pre'), 0) AS pre_visitors,
    nullif(count(DISTINCT entity_id) FILTER (period = 'post'), 0) AS post_visitors
FROM members JOIN app_log USING (entity_id) JOIN periods ON day BETWEEN first_day AND last_day
WHERE kind = 'screen_visit'
GROUP BY ALL
