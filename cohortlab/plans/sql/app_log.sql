-- App events with a lower-cased city, and no payload unless it is valid JSON.
app_log AS (
    SELECT * REPLACE (lower(city) AS city, CASE WHEN json_valid(props) THEN props END AS props)
    FROM app_events
),
