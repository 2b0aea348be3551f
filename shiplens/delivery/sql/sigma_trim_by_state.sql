-- What one three-sigma trim on both sides does to each state.
-- uses: state_deliveries
WITH judged AS (
    SELECT
        customer_state,
        delivery_days,
        delivery_days - avg(delivery_days) OVER state AS deviation,
        3 * nullif(stddev_samp(delivery_days) OVER state, 0) AS allowed
    FROM state_deliveries
    WINDOW state AS (PARTITION BY customer_state)
)
SELECT
    customer_state,
    count(*) AS order_count,
    avg(delivery_days) AS mean_days,
    stddev_samp(delivery_days) AS stddev_days,
    count(*) FILTER (deviation > allowed) AS trimmed_high,
    count(*) FILTER (deviation < -allowed) AS trimmed_low,
    avg(delivery_days) FILTER ((abs(deviation) > allowed) IS NOT TRUE) AS kept_mean_days
FROM judged
GROUP BY ALL
