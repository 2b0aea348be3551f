-- The delay by state after the whole change feed.
-- uses: orders_upsert
SELECT customer_state, avg(delay) AS avg_delay_days, count(delay) AS delivered_orders
FROM (
    SELECT *, order_delivered_customer_ts_utc::DATE - order_estimated_delivery_ts_utc::DATE AS delay
    FROM orders_upsert
)
JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered' AND delay IS NOT NULL
GROUP BY ALL
