WITH
-- include plans/sql/app_log.sql
-- include plans/sql/rated_sessions.sql
SELECT start_event_id, rating_event_id, entity_id, gap_s, csat FROM rated_sessions
