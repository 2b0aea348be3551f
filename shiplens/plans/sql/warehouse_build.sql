-- The size of each asset and the outcome of its checks.
-- uses: dq_staging_report, dq_mart_report
WITH sizes (asset, layer, row_count) AS (
    SELECT 'stg_orders', 'staging', count(*) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'staging', count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_products', 'staging', count(*) FROM stg_products
    UNION ALL SELECT 'order_status_flow', 'mart', count(*) FROM order_status_flow
    UNION ALL SELECT 'geo_delivery_delay', 'mart', count(*) FROM geo_delivery_delay
    UNION ALL SELECT 'logistics_efficiency', 'mart', count(*) FROM logistics_efficiency
    UNION ALL SELECT 'review_vs_latency', 'mart', count(*) FROM review_vs_latency
    UNION ALL SELECT 'customer_retention', 'mart', count(*) FROM customer_retention
    UNION ALL SELECT 'seller_performance', 'mart', count(*) FROM seller_performance
)
SELECT sizes.*, count(*) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed
FROM sizes
JOIN (FROM dq_staging_report UNION ALL FROM dq_mart_report) USING (asset)
GROUP BY ALL
