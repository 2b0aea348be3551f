-- Each seller's shipments and late shipments over the trailing 28 dates.
-- uses: parcels, deliveries
WITH daily AS (
    SELECT
        seller_id,
        delivered_ts::DATE AS delivery_date,
        count(*) AS shipments,
        count(*) FILTER (latency_days > 0) AS late
    FROM parcels
    JOIN deliveries USING (order_id)
    WHERE estimated_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    seller_id,
    daily.delivery_date,
    daily.shipments,
    sum(recent.shipments)::BIGINT AS shipments_28d,
    sum(recent.late)::BIGINT AS late_28d,
    sum(recent.late) / sum(recent.shipments) AS late_share_28d
FROM daily
JOIN daily AS recent USING (seller_id)
WHERE daily.delivery_date - recent.delivery_date BETWEEN 0 AND 27
GROUP BY ALL
