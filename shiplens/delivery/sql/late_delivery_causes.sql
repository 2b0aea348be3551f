-- Each state's late orders by the stage that overran the mean of its punctual orders the most.
-- uses: deliveries
WITH stages AS (
    UNPIVOT (
        SELECT
            order_id,
            customer_state,
            latency_days,
            date_diff('second', purchase_ts, approved_ts) AS approval,
            date_diff('second', approved_ts, carrier_ts) AS handling,
            date_diff('second', carrier_ts, recorded_ts) AS transit
        FROM deliveries
        JOIN raw_customers USING (customer_id)
        WHERE approval >= 0 AND handling >= 0 AND transit >= 0
    ) ON approval, handling, transit INTO NAME stage VALUE took
),
overruns AS (
    SELECT
        *,
        took - avg(took) FILTER (latency_days <= 0) OVER (PARTITION BY customer_state, stage)
            AS excess
    FROM stages
)
SELECT
    customer_state,
    stage,
    count(*) AS late_orders,
    avg(latency_days) AS avg_days_late,
    avg(excess) / 3600 AS avg_excess_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS state_share
FROM (
    SELECT *
    FROM overruns
    WHERE latency_days > 0 AND excess IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY excess DESC, stage DESC) = 1
)
GROUP BY customer_state, stage
