WITH
-- include plans/sql/app_log.sql
-- include plans/sql/confirmations.sql
starts AS (
    SELECT *
    FROM confirmations
    WHERE plan IS NOT NULL
    QUALIFY plan IS DISTINCT FROM
        lag(plan) OVER (PARTITION BY entity_id ORDER BY day, epoch_ms, event_id)
),
stays AS (
    SELECT plan, day,
        lead(day) OVER (PARTITION BY entity_id ORDER BY day, epoch_ms, event_id) AS left_on
    FROM starts
),
lengths AS (
    SELECT plan, (coalesce(left_on, (SELECT max(day) FROM app_events)) - day)::INTEGER AS stay_days,
        (sum(count(*)) OVER (PARTITION BY plan ORDER BY stay_days DESC))::BIGINT AS at_risk,
        count(left_on) AS switched, count(*) - count(left_on) AS censored
    FROM stays
    GROUP BY plan, stay_days
)
SELECT *, product(1 - switched / at_risk) OVER (PARTITION BY plan ORDER BY stay_days) AS retained
FROM lengths
