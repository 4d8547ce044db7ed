WITH
-- include plans/sql/app_log.sql
-- include plans/sql/confirmations.sql
-- include plans/sql/plan_choice.sql
latest AS (
    SELECT entity_id, plan, day AS anchor_day
    FROM confirmations
    WHERE day <= '2025-03-17'
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY epoch_ms DESC, event_id DESC) = 1
),
anchors AS (
    SELECT DISTINCT entity_id, NULL AS arm, city, anchor_day
    FROM latest LEFT JOIN (FROM uploads WHERE arm = 'test') USING (entity_id)
    WHERE plan = 'per_km'
),
-- include plans/readout/sql/steps/event_study.sql
SELECT * EXCLUDE arm FROM study
