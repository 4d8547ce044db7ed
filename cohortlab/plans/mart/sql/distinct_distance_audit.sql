SELECT entity_id, day, count(*) AS rides,
    sum(trip_km) AS trip_km, sum(DISTINCT trip_km) AS distinct_trip_km,
    sum(pickup_km) AS pickup_km, sum(DISTINCT pickup_km) AS distinct_pickup_km
FROM (SELECT DISTINCT * FROM order_facts)
WHERE status = 'completed' AND entity_id IS NOT NULL AND is_fraud IS NOT TRUE
GROUP BY entity_id, day
