WITH
-- include plans/sql/services.sql
-- include plans/mart/sql/steps/dayparts.sql
served AS (
    SELECT d.*, part, service_group,
        CASE WHEN service_group = 'passenger' THEN event_type END AS step,
        CASE WHEN service_group = 'delivery' THEN event_type END AS delivery_step,
        CASE WHEN step = 'offered' THEN order_id END AS offer,
        CASE WHEN step = 'accepted' THEN order_id END AS by_hand,
        CASE WHEN step IN ('accepted', 'auto_accepted') THEN order_id END AS accept
    FROM dispatch_events AS d
    JOIN services AS s ON s.active AND s.service_id = d.service_id AND s.city = lower(d.city)
    LEFT JOIN dayparts USING (hour)
)
SELECT entity_id, day,
    min(epoch_ms) FILTER (step = 'offered') AS first_passenger_offer_ms,
    min(epoch_ms) FILTER (step = 'accepted') AS first_passenger_accept_ms,
    min(epoch_ms) FILTER (delivery_step = 'offered') AS first_delivery_offer_ms,
    min(epoch_ms) FILTER (delivery_step = 'accepted') AS first_delivery_accept_ms,
    count(offer) AS offers,
    count(offer) FILTER (part = 'morning') AS offers_morning,
    count(offer) FILTER (part = 'afternoon') AS offers_afternoon,
    count(offer) FILTER (part = 'evening') AS offers_evening,
    count(offer) FILTER (part = 'night') AS offers_night,
    count(offer) FILTER (part = 'overnight') AS offers_overnight,
    count(accept) AS accepts,
    count(accept) FILTER (part = 'morning') AS accepts_morning,
    count(accept) FILTER (part = 'afternoon') AS accepts_afternoon,
    count(accept) FILTER (part = 'evening') AS accepts_evening,
    count(accept) FILTER (part = 'night') AS accepts_night,
    count(accept) FILTER (part = 'overnight') AS accepts_overnight,
    count(DISTINCT offer) AS offered_orders,
    count(DISTINCT offer) FILTER (part = 'morning') AS offered_orders_morning,
    count(DISTINCT offer) FILTER (part = 'afternoon') AS offered_orders_afternoon,
    count(DISTINCT offer) FILTER (part = 'evening') AS offered_orders_evening,
    count(DISTINCT offer) FILTER (part = 'night') AS offered_orders_night,
    count(DISTINCT offer) FILTER (part = 'overnight') AS offered_orders_overnight,
    count(DISTINCT by_hand) AS accepted_orders,
    count(DISTINCT by_hand) FILTER (part = 'morning') AS accepted_orders_morning,
    count(DISTINCT by_hand) FILTER (part = 'afternoon') AS accepted_orders_afternoon,
    count(DISTINCT by_hand) FILTER (part = 'evening') AS accepted_orders_evening,
    count(DISTINCT by_hand) FILTER (part = 'night') AS accepted_orders_night,
    count(DISTINCT by_hand) FILTER (part = 'overnight') AS accepted_orders_overnight,
    count(order_id) FILTER (step = 'busy') AS busy,
    count(order_id) FILTER (step = 'unreachable') AS unreachable,
    count(order_id) FILTER (step = 'offer_failed') AS offer_failed,
    count(order_id) FILTER (step = 'accept_failed') AS accept_failed,
    avg(try((pickup_json ->> 'value')::DOUBLE)) FILTER (step = 'offered') AS mean_pickup_m,
    avg(try((trip_json ->> 'value')::DOUBLE)) FILTER (step = 'offered') AS mean_trip_m
FROM served
GROUP BY entity_id, day
