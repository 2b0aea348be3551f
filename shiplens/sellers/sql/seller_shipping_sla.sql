-- How often each seller reached the carrier after the shipping limit.
-- uses: billable_items, distinct_orders
WITH deadlines AS (
    SELECT
        order_id,
        seller_id,
        max(try_strptime(
            regexp_extract(shipping_limit_date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
            '%Y-%m-%d %H:%M:%S'
        )) AS deadline
    FROM billable_items
    GROUP BY ALL
)
SELECT
    seller_id,
    count(*) AS shipments,
    count(*) FILTER (carrier_ts > deadline) AS missed,
    avg((carrier_ts > deadline)::INT) AS missed_share,
    avg(date_diff('second', deadline, carrier_ts) / 3600) FILTER (carrier_ts > deadline)
        AS avg_hours_over,
    count(*) FILTER (carrier_ts > deadline AND recorded_ts::DATE > estimated_ts::DATE)
        AS missed_and_late
FROM deadlines
JOIN distinct_orders USING (order_id)
WHERE seller_id IS NOT NULL AND deadline IS NOT NULL AND carrier_ts IS NOT NULL
GROUP BY ALL
