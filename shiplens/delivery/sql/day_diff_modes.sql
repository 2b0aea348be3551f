-- Delivery days and lateness as dates crossed and as whole 24-hour periods.
-- uses: deliveries
SELECT
    order_id,
    delivery_days AS delivery_days_calendar,
    date_sub('day', purchase_ts, delivered_ts) AS delivery_days_elapsed,
    latency_days AS latency_days_calendar,
    date_sub('day', estimated_ts, delivered_ts) AS latency_days_elapsed
FROM deliveries
