-- Every raw order row with its times read, repeats included.
SELECT
    *,
    CASE WHEN order_status = 'delivered' THEN coalesce(recorded_ts, estimated_ts)
         ELSE recorded_ts END AS delivered_ts,
    purchase_ts::DATE AS purchase_date,
    date_trunc('month', purchase_ts)::DATE AS purchase_month,
    delivered_ts::DATE - purchase_ts::DATE AS delivery_days,
    delivered_ts::DATE - estimated_ts::DATE AS latency_days
FROM (
    SELECT
        order_id,
        customer_id,
        order_status,
        try_strptime(
            regexp_extract(COLUMNS('_(timestamp|at|date)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
            '%Y-%m-%d %H:%M:%S'
        )
    FROM raw_orders
) AS parsed (
    order_id, customer_id, order_status,
    purchase_ts, approved_ts, carrier_ts, recorded_ts, estimated_ts
)
