-- Review scores by days of lateness, from 15 early to 15 late.
-- uses: deliveries, order_scores
SELECT
    least(15, greatest(-15, latency_days)) AS latency_days,
    count(*) AS delivered_orders,
    count(score) AS reviewed_orders,
    avg(score) AS avg_review_score,
    avg((score = 5)::INT) AS top_share,
    avg((score <= 2)::INT) AS low_share
FROM deliveries
LEFT JOIN order_scores USING (order_id)
WHERE estimated_ts IS NOT NULL
GROUP BY ALL
