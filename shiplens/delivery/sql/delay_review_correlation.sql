-- Linear and rank correlation of lateness and score, per state and overall.
-- uses: deliveries, order_scores
WITH reviewed AS (
    SELECT customer_state, latency_days, score
    FROM deliveries
    JOIN order_scores USING (order_id)
    LEFT JOIN raw_customers USING (customer_id)
    WHERE estimated_ts IS NOT NULL
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_latency + count(*) OVER by_latency) / 2 AS latency_rank,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank
    FROM (
        SELECT 'state' AS scope, * FROM reviewed
        UNION ALL
        SELECT 'all', NULL, latency_days, score FROM reviewed
    )
    WINDOW
        by_latency AS (PARTITION BY scope, customer_state ORDER BY latency_days),
        by_score AS (PARTITION BY scope, customer_state ORDER BY score)
)
SELECT
    scope,
    customer_state,
    count(*) AS order_count,
    round(nullif(corr(latency_days, score), 'NaN'::DOUBLE), 9) AS pearson,
    round(nullif(corr(latency_rank, score_rank), 'NaN'::DOUBLE), 9) AS spearman
FROM ranked
GROUP BY ALL
