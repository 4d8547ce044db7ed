WITH
-- include plans/sql/credited_visits.sql
SELECT entity_id, txn_id, day AS purchase_day, visit_event_id, source
FROM payments JOIN credited_visits USING (entity_id, day)
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY epoch_ms DESC, txn_id DESC) = 1
