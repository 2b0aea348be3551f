-- Order rows that have been shipped, and those that have been delivered.
SELECT
    unnest(['purchased', 'shipped']) AS source_status,
    unnest(['shipped', 'delivered']) AS target_status,
    unnest([under_way + arrived, arrived])::BIGINT AS order_count
FROM (
    SELECT
        sum((order_status IS NOT DISTINCT FROM 'shipped')::INT) AS under_way,
        sum((order_status IS NOT DISTINCT FROM 'delivered')::INT) AS arrived
    FROM raw_orders
)
