WITH RECURSIVE
-- include plans/design/sql/steps/account_groups.sql
SELECT * FROM account_groups
