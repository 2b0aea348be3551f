-- Each delivery's mean review score, if any, beside its days of lateness.
-- uses: judged_deliveries, review_rows
SELECT DISTINCT
    order_id,
    (SELECT avg(score) FROM review_rows WHERE order_id = delivery.order_id) AS review_score,
    latency_days::DOUBLE AS latency_days
FROM judged_deliveries AS delivery
WHERE NOT is_outlier AND latency_days IS NOT NULL
