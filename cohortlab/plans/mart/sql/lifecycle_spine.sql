WITH
-- include plans/sql/open_days.sql
SELECT entity_id, day, open_days.city, vehicle, device, licence,
    coalesce(p.first_ride, DATE '2029-12-31') AS first_ride,
    coalesce(p.milestone_ride, DATE '2029-12-31') AS milestone_ride,
    (p.milestone_ride > day) IS NOT FALSE AS onboarding,
    (last_day(p.first_ride) >= day) IS NOT FALSE AS first_time
FROM open_days JOIN entity_profile AS p USING (entity_id)
WHERE activated IS NOT NULL
