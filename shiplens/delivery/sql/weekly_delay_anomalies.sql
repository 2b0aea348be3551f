-- Each state's weeks of deliveries against its eight calendar weeks before.
-- uses: state_deliveries
WITH dated AS (
    SELECT customer_state, date_trunc('week', delivered_ts)::DATE AS week_start, delivery_days
    FROM state_deliveries
),
weeks AS (
    SELECT customer_state, week_start, count(*) AS order_count, avg(delivery_days) AS avg_days
    FROM dated
    GROUP BY ALL
),
compared AS (
    SELECT
        weeks.*,
        count(earlier.delivery_days) AS baseline_orders,
        avg(earlier.delivery_days) AS baseline_mean,
        stddev_samp(earlier.delivery_days) AS baseline_stddev
    FROM weeks
    LEFT JOIN dated AS earlier
      ON earlier.customer_state IS NOT DISTINCT FROM weeks.customer_state
     AND weeks.week_start - earlier.week_start BETWEEN 7 AND 56
    GROUP BY ALL
)
SELECT
    *,
    baseline_orders >= 30 AND avg_days > baseline_mean + 3 * baseline_stddev / sqrt(order_count)
        AS is_anomaly
FROM compared
