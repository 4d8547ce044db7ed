WITH
-- include plans/sql/panel.sql
SELECT * FROM panel
