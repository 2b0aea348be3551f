-- Every raw item row, repeats included, with its price as amount and its freight as freight.
SELECT
    *,
    try_cast(regexp_extract(price, '^-?\d+(\.\d+)?$') AS DOUBLE) AS amount,
    try_cast(regexp_extract(freight_value, '^-?\d+(\.\d+)?$') AS DOUBLE) AS freight
FROM raw_order_items
