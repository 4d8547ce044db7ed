WITH
-- include plans/mart/sql/steps/tags.sql
SELECT * FROM tags
