-- Updates, copies and violations of the order checks per day of arrival.
-- uses: distinct_updates
SELECT
    received_at::DATE AS received_date,
    count(*) AS update_count,
    sum(copies - 1)::BIGINT AS extra_copies,
    count(*) FILTER (NOT is_deleted AND order_status IS NULL) AS null_status,
    count(*) FILTER (NOT is_deleted AND order_status NOT IN (
        'created', 'approved', 'invoiced', 'processing',
        'shipped', 'delivered', 'canceled', 'unavailable'
    )) AS unknown_status,
    count(*) FILTER (NOT is_deleted AND purchase_ts IS NULL) AS no_purchase_time,
    count(*) FILTER (NOT is_deleted AND order_status = 'delivered' AND delivered_ts IS NULL)
        AS delivered_without_time,
    null_status + unknown_status + no_purchase_time + delivered_without_time = 0 AS passed
FROM distinct_updates
GROUP BY received_date
