WITH
-- include plans/sql/credited_visits.sql
SELECT txn_id, entity_id, day, visit_event_id, source
FROM payments LEFT JOIN credited_visits USING (entity_id, day)
