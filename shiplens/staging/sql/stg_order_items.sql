-- Staged items: billable rows with typed numbers, repeats included.
-- uses: item_rows
SELECT * EXCLUDE (amount, freight) REPLACE (
    try_cast(regexp_extract(order_item_id, '^-?\d{1,18}$') AS BIGINT) AS order_item_id,
    amount AS price,
    freight AS freight_value
)
FROM item_rows
WHERE 0 < freight AND freight <= amount
