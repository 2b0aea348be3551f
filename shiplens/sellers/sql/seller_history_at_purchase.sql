-- Each shipment beside its seller's deliveries that had arrived before the purchase.
-- uses: parcels, distinct_orders
WITH shipments AS (
    SELECT * FROM parcels JOIN distinct_orders USING (order_id) WHERE purchase_ts IS NOT NULL
),
arrivals AS (
    SELECT *
    FROM shipments
    WHERE order_status = 'delivered' AND estimated_ts IS NOT NULL AND recorded_ts >= purchase_ts
)
SELECT
    shipments.order_id,
    shipments.seller_id,
    count(arrivals.order_id) AS prior_deliveries,
    avg(arrivals.delivery_days) AS prior_avg_days,
    avg((arrivals.latency_days > 0)::INT) AS prior_late_share
FROM shipments
LEFT JOIN arrivals
  ON arrivals.seller_id = shipments.seller_id AND arrivals.recorded_ts < shipments.purchase_ts
GROUP BY ALL
