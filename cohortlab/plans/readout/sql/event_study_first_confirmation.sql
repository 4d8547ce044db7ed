WITH
-- include plans/readout/sql/steps/first_confirmations.sql
-- include plans/readout/sql/steps/event_study.sql
SELECT * EXCLUDE arm FROM study
