-- Each month's delay figures with and without the filled-in delivery times.
-- uses: deliveries
SELECT
    purchase_month,
    count(*) AS delivered_orders,
    count(*) - count(recorded_ts) AS imputed_orders,
    avg(latency_days) AS avg_latency_all,
    avg((latency_days > 0)::INT) AS late_share_all,
    avg(latency_days) FILTER (recorded_ts IS NOT NULL) AS avg_latency_recorded,
    avg((latency_days > 0)::INT) FILTER (recorded_ts IS NOT NULL) AS late_share_recorded
FROM deliveries
WHERE purchase_ts IS NOT NULL AND estimated_ts IS NOT NULL
GROUP BY ALL
