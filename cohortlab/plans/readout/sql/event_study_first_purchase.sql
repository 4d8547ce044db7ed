WITH
-- include plans/sql/plan_choice.sql
-- include plans/sql/payments.sql
launches AS (
    SELECT lower(city) AS city, min(day) AS launch_day
    FROM app_events WHERE kind IN ('plan_viewed', 'plan_confirmed') GROUP BY ALL
),
anchors AS (
    SELECT entity_id, arm, city, min(day) AS anchor_day
    FROM members JOIN launches USING (city) JOIN payments USING (entity_id)
    WHERE day BETWEEN launch_day AND '2025-03-17'
    GROUP BY ALL
),
-- include plans/readout/sql/steps/event_study.sql
SELECT * FROM study
