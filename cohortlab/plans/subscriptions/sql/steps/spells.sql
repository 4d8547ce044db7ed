-- include plans/sql/app_log.sql
-- include plans/sql/confirmations.sql
spells AS (
    SELECT event_id AS start_event_id, entity_id, city, plan, lead(plan) OVER w AS next_plan,
        day AS start_day, lead(day) OVER w AS end_day, (end_day - day)::INTEGER AS spell_days,
        epoch_ms AS start_ms, lead(epoch_ms) OVER w AS end_ms
    FROM confirmations
    WINDOW w AS (PARTITION BY entity_id ORDER BY epoch_ms, event_id)
    QUALIFY spell_days >= 2
),
