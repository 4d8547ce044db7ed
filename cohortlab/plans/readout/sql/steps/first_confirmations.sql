-- include plans/sql/app_log.sql
-- include plans/sql/confirmations.sql
anchors AS (
    SELECT entity_id, NULL AS arm, city, day AS anchor_day
    FROM confirmations
    WHERE day <= '2025-03-17'
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY day, epoch_ms, event_id) = 1
),
