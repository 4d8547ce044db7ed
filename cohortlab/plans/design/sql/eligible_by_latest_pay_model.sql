WITH candidates AS (
    SELECT entity_id, lower(city) AS city, count(DISTINCT day) AS order_days
    FROM order_facts
    WHERE status = 'completed' AND order_type = 'app' AND day BETWEEN '2025-02-01' AND '2025-02-16'
    GROUP BY ALL
),
last_paid AS (
    SELECT entity_id, day AS last_txn_day, pay_model
    FROM ledger_txns
    WHERE txn_type = 'order' AND status = 'success' AND service = 'bike'
        AND day BETWEEN '2025-01-05' AND '2025-02-03'
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY day DESC, epoch_ms DESC, txn_id DESC
    ) = 1
),
targeted AS (
    SELECT DISTINCT entity_id, true AS listed
    FROM cohort_lists
    WHERE day >= '2025-01-18' AND kind = 'custom' AND user_type = 'driver' AND active
        AND contains(list_name, 'subs')
)
SELECT entity_id, city, order_days, last_txn_day,
    count(*) OVER (PARTITION BY city) AS city_entities, listed IS TRUE AS in_audience
FROM candidates JOIN last_paid USING (entity_id) LEFT JOIN targeted USING (entity_id)
WHERE pay_model = 'per_km'
