WITH priced AS (
    SELECT *, gross - take + total_incentives - tax AS before_fee,
        coalesce(pickup_km, 0) + coalesce(trip_km, 0) AS km,
        coalesce(login_hours, 0) - coalesce(idle_hours, 0) AS busy
    FROM earnings_daily
)
SELECT entity_id, day,
    sum(gross) AS gross,
    sum(take) AS take,
    sum(order_earnings) AS order_earnings,
    sum(special_incentives) AS special_incentives,
    sum(spread_plan_fee) AS spread_plan_fee,
    sum(pickup_km) AS pickup_km,
    sum(trip_km) AS trip_km,
    sum(plan_orders)::BIGINT AS plan_orders,
    sum(before_fee - spread_plan_fee) AS net_earnings,
    sum(before_fee - spread_plan_fee) / nullif(sum(km), 0) AS net_per_km,
    sum(order_earnings) / nullif(sum(km), 0) AS order_per_km,
    sum(before_fee - plan_purchase_amount) / nullif(sum(busy), 0) AS net_per_hour,
    sum(order_earnings) / nullif(sum(busy), 0) AS order_per_hour
FROM priced
GROUP BY entity_id, day
