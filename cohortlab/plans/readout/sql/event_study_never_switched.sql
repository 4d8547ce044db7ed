WITH
-- include plans/sql/app_log.sql
-- include plans/sql/confirmations.sql
-- include plans/sql/plan_choice.sql
loyal AS (
    SELECT entity_id, min(day) AS anchor_day
    FROM confirmations
    WHERE day <= '2025-04-06'
    GROUP BY entity_id
    HAVING min(plan) = 'per_km' AND max(plan) = 'per_km' AND anchor_day <= '2025-03-17'
),
anchors AS (
    SELECT DISTINCT entity_id, NULL AS arm, city, anchor_day
    FROM loyal LEFT JOIN (FROM uploads WHERE arm = 'test') USING (entity_id)
),
-- include plans/readout/sql/steps/event_study.sql
SELECT * EXCLUDE arm FROM study
