SELECT lower(city) AS city, floor(epoch_ms / 3600000)::BIGINT * 3600000 AS hour_start_ms,
    count(*) FILTER (event_type = 'offered') AS offers,
    count(*) FILTER (event_type IN ('accepted', 'auto_accepted')) AS accepts,
    count(*) FILTER (event_type IN ('offer_failed', 'accept_failed')) AS failures,
    accepts / nullif(offers, 0) AS accept_rate
FROM (SELECT DISTINCT event_id, city, epoch_ms, event_type FROM dispatch_events)
GROUP BY lower(city), hour_start_ms
