-- Mean days from estimate to delivery per customer state.
-- uses: order_rows
SELECT customer_state, avg(latency_days) AS avg_delay_days, count(latency_days) AS delivered_orders
FROM order_rows
JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered' AND latency_days IS NOT NULL
GROUP BY ALL
