-- Statuses outside the accepted ones, with the accepted status they were probably meant as.
WITH accepted (status) AS (
    VALUES ('created'), ('approved'), ('invoiced'), ('processing'),
           ('shipped'), ('delivered'), ('canceled'), ('unavailable')
)
SELECT
    source_table,
    order_status,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    status AS suggested_status
FROM (
    SELECT 'raw_orders' AS source_table, order_id, order_status FROM raw_orders
    UNION ALL
    SELECT 'order_updates', order_id, order_status FROM order_updates WHERE operation <> 'delete'
)
LEFT JOIN accepted ON status = lower(regexp_extract(order_status, '^ *([A-Za-z]+) *$', 1))
WHERE order_status NOT IN (FROM accepted)
GROUP BY ALL
