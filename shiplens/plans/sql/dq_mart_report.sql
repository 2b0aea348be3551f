-- Violations of each declared check of the marts.
-- uses: order_status_flow, geo_delivery_delay, logistics_efficiency
-- uses: review_vs_latency, customer_retention, seller_performance
WITH counts AS (
    UNPIVOT (
        SELECT
            'order_status_flow' AS asset,
            count(*) - count(COLUMNS('(.+)')) AS "\1 not_null",
            count(*) FILTER (order_count <= 0) AS "order_count positive"
        FROM order_status_flow
    ) ON COLUMNS(' ')
    UNION ALL
    UNPIVOT (
        SELECT
            'geo_delivery_delay' AS asset,
            count(*) - count(COLUMNS('(.+)')) AS "\1 not_null",
            count(*) FILTER (delivered_orders <= 0) AS "delivered_orders positive"
        FROM geo_delivery_delay
    ) ON COLUMNS(' ')
    UNION ALL
    UNPIVOT (
        SELECT
            'logistics_efficiency' AS asset,
            count(*) - count(order_id) AS "order_id not_null",
            count(DISTINCT order_id) FILTER (copies > 1) AS "order_id unique",
            count(*) FILTER (delivery_days_actual <= 0) AS "delivery_days_actual positive",
            count(*) FILTER (delivery_days_estimated <= 0) AS "delivery_days_estimated positive",
            count(*) FILTER (freight_ratio <= 0) AS "freight_ratio positive",
            count(*) FILTER (
                delivery_days_actual
                > (SELECT max(mean_days + 3 * stddev_days) FROM judged_deliveries)
            ) AS "delivery_days_actual no_outliers"
        FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM logistics_efficiency)
    ) ON COLUMNS(' ')
    UNION ALL
    UNPIVOT (
        SELECT
            'review_vs_latency' AS asset,
            count(*) - count(COLUMNS('(order_id|latency_days)')) AS "\1 not_null",
            count(DISTINCT order_id) FILTER (copies > 1) AS "order_id unique"
        FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM review_vs_latency)
    ) ON COLUMNS(' ')
    UNION ALL
    UNPIVOT (
        SELECT
            'customer_retention' AS asset,
            count(*) - count(COLUMNS('^((customer|first|has)_.+)')) AS "\1 not_null",
            count(DISTINCT customer_unique_id) FILTER (copies > 1) AS "customer_unique_id unique"
        FROM (
            SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS copies
            FROM customer_retention
        )
    ) ON COLUMNS(' ')
    UNION ALL
    UNPIVOT (
        SELECT
            'seller_performance' AS asset,
            count(*) - count(seller_id) AS "seller_id not_null",
            count(DISTINCT seller_id) FILTER (copies > 1) AS "seller_id unique"
        FROM (SELECT *, count(*) OVER (PARTITION BY seller_id) AS copies FROM seller_performance)
    ) ON COLUMNS(' ')
)
SELECT
    asset,
    split_part(name, ' ', 1) AS column_name,
    split_part(name, ' ', 2) AS check_name,
    value AS violations,
    value = 0 AND (check_name <> 'no_outliers' OR EXISTS (FROM logistics_efficiency)) AS passed
FROM counts
