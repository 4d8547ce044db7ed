WITH
-- include plans/sql/mandates.sql
SELECT entity_id, event_id, day AS changed_day, status, created
FROM mandates
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY epoch_ms DESC, event_id DESC) = 1
