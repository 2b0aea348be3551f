-- Distinct item rows that were charged some freight, but no more than their price.
-- uses: item_rows
SELECT DISTINCT * FROM item_rows WHERE 0 < freight AND freight <= amount
