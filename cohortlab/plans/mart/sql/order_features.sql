WITH
-- include plans/sql/services.sql
-- include plans/mart/sql/steps/dayparts.sql
judged AS (
    SELECT o.*, category, part,
        status = 'completed' AS done,
        done AND is_fraud IS NOT TRUE AS clean,
        clean AND service_group = 'passenger' AS ride,
        if(ride, coalesce(pickup_km, 0), 0) AS pickup,
        if(ride, coalesce(trip_km, 0), 0) AS trip
    FROM (SELECT DISTINCT * FROM order_facts) AS o
    JOIN services USING (service_id)
    LEFT JOIN dayparts USING (hour)
    WHERE active AND entity_id IS NOT NULL
)
SELECT entity_id, day,
    min(epoch_ms) FILTER (done) AS first_order_ms,
    count(*) FILTER (done AND category = 'bike') AS bike_orders,
    count(*) FILTER (done AND category = 'auto') AS auto_orders,
    count(*) FILTER (done AND category = 'cab') AS cab_orders,
    count(*) FILTER (done AND category = 'delivery') AS delivery_orders,
    count(*) FILTER (done AND category = 'courier') AS courier_orders,
    count(*) FILTER (rating BETWEEN 1 AND 5) AS ratings,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
    count(*) FILTER (rating BETWEEN 1 AND 2) AS low_rated,
    count(*) FILTER (is_fraud) AS frauds,
    count(*) FILTER (clean AND category = 'delivery') AS delivery_rides,
    count(*) FILTER (clean AND category = 'courier') AS courier_rides,
    count(*) FILTER (ride AND preferred_route) AS preferred_rides,
    count(*) FILTER (ride AND booked_on_ride) AS on_ride_bookings,
    count(corridor) FILTER (ride) AS corridor_rides,
    count(*) FILTER (ride) AS rides,
    count(*) FILTER (ride AND part = 'morning') AS rides_morning,
    count(*) FILTER (ride AND part = 'afternoon') AS rides_afternoon,
    count(*) FILTER (ride AND part = 'evening') AS rides_evening,
    count(*) FILTER (ride AND part = 'night') AS rides_night,
    count(*) FILTER (ride AND part = 'overnight') AS rides_overnight,
    sum(pickup) AS pickup_km,
    sum(if(part = 'morning', pickup, 0)) AS pickup_km_morning,
    sum(if(part = 'afternoon', pickup, 0)) AS pickup_km_afternoon,
    sum(if(part = 'evening', pickup, 0)) AS pickup_km_evening,
    sum(if(part = 'night', pickup, 0)) AS pickup_km_night,
    sum(if(part = 'overnight', pickup, 0)) AS pickup_km_overnight,
    sum(trip) AS trip_km,
    sum(if(part = 'morning', trip, 0)) AS trip_km_morning,
    sum(if(part = 'afternoon', trip, 0)) AS trip_km_afternoon,
    sum(if(part = 'evening', trip, 0)) AS trip_km_evening,
    sum(if(part = 'night', trip, 0)) AS trip_km_night,
    sum(if(part = 'overnight', trip, 0)) AS trip_km_overnight
FROM judged
GROUP BY entity_id, day
