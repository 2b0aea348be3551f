-- Each purchase month before and after the change feed.
-- uses: orders_upsert
SELECT
    date_trunc('month', order_purchase_ts_utc)::DATE AS purchase_month,
    count(*) FILTER (NOT is_after) AS orders_before,
    count(*) FILTER (is_after) AS orders_after,
    count(*) FILTER (is_after AND order_status = 'delivered') AS delivered_after,
    bool_or(order_id IN (SELECT order_id FROM order_updates)) AS rewritten
FROM (
    SELECT DISTINCT *, false AS is_after FROM stg_orders
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM orders_upsert
)
GROUP BY ALL
