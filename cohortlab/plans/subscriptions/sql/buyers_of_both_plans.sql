WITH
-- include plans/sql/purchases.sql
SELECT entity_id FROM purchases WHERE amount = 3
INTERSECT
SELECT entity_id FROM purchases WHERE amount = 11
