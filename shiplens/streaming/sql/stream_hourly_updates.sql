-- Punctual and late updates per hour of occurrence and status.
-- uses: distinct_updates
SELECT
    date_trunc('hour', changed_at) AS hour_start,
    order_status,
    count(*) FILTER (received_at <= changed_at + INTERVAL 48 HOUR) AS update_count,
    count(*) FILTER (received_at > changed_at + INTERVAL 48 HOUR) AS late_count
FROM distinct_updates
WHERE NOT is_deleted
GROUP BY ALL
