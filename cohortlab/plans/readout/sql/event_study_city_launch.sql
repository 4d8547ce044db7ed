WITH
-- include plans/sql/plan_choice.sql
launches AS (SELECT city, min(day) AS anchor_day FROM uploads WHERE arm = 'test' GROUP BY city),
anchors AS (FROM members JOIN launches USING (city)),
-- include plans/readout/sql/steps/event_study.sql
SELECT * FROM study
