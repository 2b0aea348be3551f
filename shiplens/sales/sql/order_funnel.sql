-- How far each month's orders have come, and how many were called off.
-- uses: distinct_orders
SELECT
    purchase_month,
    count(*) AS placed,
    count(*) FILTER (
        order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')
        OR coalesce(approved_ts, carrier_ts, recorded_ts) IS NOT NULL
    ) AS paid,
    count(*) FILTER (
        order_status IN ('shipped', 'delivered') OR coalesce(carrier_ts, recorded_ts) IS NOT NULL
    ) AS shipped,
    count(*) FILTER (order_status = 'delivered' OR recorded_ts IS NOT NULL) AS delivered,
    count(*) FILTER (order_status = 'canceled') AS canceled,
    count(*) FILTER (order_status = 'unavailable') AS unavailable,
    (canceled + unavailable) / placed AS lost_share
FROM distinct_orders
GROUP BY purchase_month
