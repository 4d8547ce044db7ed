-- All the values whose percentiles approx_offer_distance_percentiles estimates.
WITH offers AS (
    SELECT lower(city) AS city, try((pickup_json ->> 'value')::DOUBLE) AS pickup,
        try((trip_json ->> 'value')::DOUBLE) AS trip
    FROM dispatch_events
    WHERE event_type = 'offered'
)
SELECT city, measure, list(metres) AS metres
FROM (UNPIVOT offers ON pickup, trip INTO NAME measure VALUE metres)
GROUP BY city, measure
