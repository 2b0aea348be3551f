-- The number and mean score of each order's reviews.
-- uses: scored_reviews
SELECT order_id, count(*) AS review_count, avg(score) AS score FROM scored_reviews GROUP BY ALL
