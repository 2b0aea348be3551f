-- Each recorded delivery with the reviews answered within 14 days, or with nulls.
-- uses: deliveries, scored_reviews
SELECT
    deliveries.order_id,
    recorded_ts AS delivered_ts,
    review_id,
    score AS review_score,
    date_diff('second', recorded_ts, answered_ts) / 3600 AS hours_to_answer
FROM deliveries
LEFT JOIN scored_reviews
  ON scored_reviews.order_id = deliveries.order_id
 AND answered_ts BETWEEN recorded_ts AND recorded_ts + INTERVAL 336 HOUR
WHERE recorded_ts IS NOT NULL
