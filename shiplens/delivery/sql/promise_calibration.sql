-- The least shift of each state's estimates with which 95% of its orders would have been on time.
-- uses: deliveries
SELECT
    customer_state,
    count(*) AS delivered_orders,
    avg((latency_days <= 0)::INT) AS on_time_share,
    list_sort(list(latency_days))[(95 * count(*) + 99) // 100] AS shift_days
FROM deliveries
JOIN raw_customers USING (customer_id)
WHERE recorded_ts IS NOT NULL AND estimated_ts IS NOT NULL
GROUP BY ALL
