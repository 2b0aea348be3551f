-- Each month's sellers ranked by speed, beside their rank in the month before.
-- uses: parcels, deliveries
WITH ranked AS (
    SELECT
        purchase_month,
        seller_id,
        count(*) AS shipments,
        sum(delivery_days) / count(*) AS avg_delivery_days,
        dense_rank() OVER (PARTITION BY purchase_month ORDER BY avg_delivery_days) AS speed_rank
    FROM parcels
    JOIN deliveries USING (order_id)
    WHERE delivery_days IS NOT NULL
    GROUP BY purchase_month, seller_id
)
SELECT
    ranked.*,
    earlier.speed_rank AS previous_rank,
    earlier.speed_rank - ranked.speed_rank AS places_gained
FROM ranked
LEFT JOIN ranked AS earlier
  ON earlier.seller_id = ranked.seller_id
 AND earlier.purchase_month + INTERVAL 1 MONTH = ranked.purchase_month
