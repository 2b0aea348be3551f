-- Violations of each declared check of the staging tables.
-- uses: stg_orders, stg_order_items, stg_products
WITH counts AS (
    UNPIVOT (
        SELECT
            'stg_orders' AS asset,
            count(*) AS row_count,
            count(*) - count(order_id) AS "order_id not_null",
            count(DISTINCT order_id) FILTER (copies > 1) AS "order_id unique",
            count(*) - count(order_status) AS "order_status not_null",
            count(*) FILTER (order_status NOT IN (
                'created', 'approved', 'invoiced', 'processing',
                'shipped', 'delivered', 'canceled', 'unavailable'
            )) AS "order_status accepted_values",
            count(*) - count(order_purchase_ts_utc) AS "order_purchase_ts_utc not_null",
            count(*) FILTER (order_delivered_customer_ts_utc IS NULL AND order_status = 'delivered')
                AS "order_delivered_customer_ts_utc delivered_has_time"
        FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM stg_orders)
    ) ON COLUMNS(' ')
    UNION ALL
    UNPIVOT (
        SELECT
            'stg_order_items' AS asset,
            count(*) AS row_count,
            count(*) - count(COLUMNS('^(.*_id|price|freight_value)$')) AS "\1 not_null",
            count(*) FILTER (order_item_id <= 0) AS "order_item_id positive",
            count(*) FILTER (price <= 0) AS "price positive",
            count(*) FILTER (freight_value <= 0) AS "freight_value positive",
            count(*) FILTER (freight_value > price) AS "freight_value freight_within_price",
            count(*) FILTER (order_id NOT IN (SELECT order_id FROM stg_orders))
                AS "order_id maps_to_order"
        FROM stg_order_items
    ) ON COLUMNS(' ')
    UNION ALL
    UNPIVOT (
        SELECT
            'stg_products' AS asset,
            count(*) AS row_count,
            count(*) - count(product_id) AS "product_id not_null",
            count(DISTINCT product_id) FILTER (copies > 1) AS "product_id unique"
        FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS copies FROM stg_products)
    ) ON COLUMNS(' ')
)
SELECT
    asset,
    split_part(name, ' ', 1) AS column_name,
    split_part(name, ' ', 2) AS check_name,
    value AS violations,
    value = 0
        AND (row_count > 0 OR check_name NOT IN ('delivered_has_time', 'freight_within_price'))
        AS passed
FROM counts
