-- The highest revision of each subscription, with its order list if that is a JSON array.
purchases AS (
    SELECT *,
        CASE WHEN json_valid(orders_json) AND ltrim(orders_json) LIKE '[%'
            THEN json_extract(orders_json, '$[*]')
        END AS entries
    FROM subscriptions
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY revision DESC) = 1
),
