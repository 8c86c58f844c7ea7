-- The valid records of the focus product, or all valid records if it has none.
WITH valid AS {{valid_records}}
SELECT * FROM valid
WHERE product_id = 'torre_doble' OR NOT EXISTS (FROM valid WHERE product_id = 'torre_doble')
