WITH cancelled AS (
    SELECT DISTINCT order_id, entity_id, day, pickup_km, trip_km, cancellation.*
    FROM order_facts
    WHERE entity_id IS NOT NULL AND cancellation IS NOT NULL
)
SELECT entity_id, day,
    max(MAP {'unrated': -1, 'low': 1, 'mid': 2, 'high': 3}[reliability]) AS reliability_rank,
    avg(customer_called) AS mean_customer_called,
    avg(customer_messaged) AS mean_customer_messaged,
    avg(entity_called) AS mean_entity_called,
    avg(entity_messaged) AS mean_entity_messaged,
    avg(pickup_km) AS mean_pickup_km,
    avg(trip_km) AS mean_trip_km,
    avg(moved_km) AS mean_moved_km,
    avg(remaining_km) AS mean_remaining_km,
    avg(minutes_to_cancel) AS mean_minutes_to_cancel,
    count(*) FILTER (cancelled_by = 'customer') / count(*) AS customer_share,
    count(*) FILTER (cancelled_by = 'driver') / count(*) AS driver_share,
    count(*) FILTER (starts_with(reason, 'Poor Match')) AS poor_match,
    count(*) FILTER (reason = 'Instant Cancel') AS instant,
    count(*) FILTER (reason = 'Unknown') AS unclassified,
    count(*) FILTER (reason = 'Off App') AS off_app,
    count(*) FILTER ('Wrong Way' IN reason AND 'Poor Match' NOT IN reason) AS wrong_way,
    count(*) FILTER ('Stationary' IN reason AND 'Poor Match' NOT IN reason) AS stationary,
    count(*) FILTER ('Absent' IN reason) AS absent,
    count(*) FILTER ('Low Intent' IN reason) AS low_intent,
    count(*) FILTER ('Lapsed Customer' IN reason) AS lapsed
FROM cancelled
GROUP BY entity_id, day
