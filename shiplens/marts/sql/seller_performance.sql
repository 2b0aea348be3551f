-- Each seller's means over one record per order row and review row, and their ranks.
-- uses: billable_items, order_rows, review_rows
SELECT
    seller_id,
    avg(score) AS avg_review_score,
    avg(delivery_days::DOUBLE) AS avg_delivery_days,
    dense_rank() OVER fastest_first AS fulfillment_speed_rank,
    dense_rank() OVER best_first AS review_score_rank,
    count(order_id) AS delivered_orders
FROM (SELECT DISTINCT seller_id, order_id FROM billable_items)
JOIN order_rows USING (order_id)
LEFT JOIN review_rows USING (order_id)
WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
GROUP BY seller_id
WINDOW
    fastest_first AS (ORDER BY sum(delivery_days) / count(*)),
    best_first AS (ORDER BY avg(score) DESC NULLS LAST)
