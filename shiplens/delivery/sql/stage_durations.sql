-- Hours spent in approval, handling and transit per purchase month.
-- uses: distinct_orders
WITH durations AS (
    UNPIVOT (
        SELECT
            purchase_month,
            date_diff('second', purchase_ts, approved_ts) / 3600 AS approval,
            date_diff('second', approved_ts, carrier_ts) / 3600 AS handling,
            date_diff('second', carrier_ts, recorded_ts) / 3600 AS transit
        FROM distinct_orders
        WHERE purchase_ts IS NOT NULL
    ) ON approval, handling, transit INTO NAME stage VALUE hours
)
SELECT
    purchase_month,
    stage,
    count(*) FILTER (hours >= 0) AS order_count,
    count(*) FILTER (hours < 0) AS backward_orders,
    avg(hours) FILTER (hours >= 0) AS avg_hours,
    quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
    quantile_cont(hours, 0.95) FILTER (hours >= 0) AS p95_hours
FROM durations
GROUP BY ALL
