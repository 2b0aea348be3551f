-- Sellers ranked on speed and on each order's latest review.
-- uses: parcels, deliveries, scored_reviews
SELECT
    seller_id,
    count(*) AS delivered_orders,
    count(score) AS reviewed_orders,
    avg(delivery_days) AS avg_delivery_days,
    avg(score) AS avg_review_score,
    dense_rank() OVER fastest_first AS fulfillment_speed_rank,
    dense_rank() OVER best_first AS review_score_rank
FROM parcels
JOIN deliveries USING (order_id)
LEFT JOIN (
    SELECT order_id, first(score ORDER BY answered_ts DESC NULLS LAST, score) AS score
    FROM scored_reviews
    GROUP BY ALL
) USING (order_id)
WHERE delivery_days IS NOT NULL
GROUP BY seller_id
WINDOW
    fastest_first AS (ORDER BY sum(delivery_days) / count(*)),
    best_first AS (ORDER BY avg(score) DESC NULLS LAST)
