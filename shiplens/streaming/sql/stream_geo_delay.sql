-- Deliveries, late deliveries and mean delay per state, each order once.
-- uses: deliveries
SELECT
    customer_state,
    count(*) AS delivered_orders,
    count(*) FILTER (latency_days > 0) AS late_orders,
    avg(latency_days) AS avg_delay_days
FROM deliveries
JOIN raw_customers USING (customer_id)
WHERE latency_days IS NOT NULL
GROUP BY ALL
