-- Each update of the change feed once, with its number of copies and its order's times read.
SELECT
    *,
    CASE WHEN order_status = 'delivered' THEN coalesce(recorded_ts, estimated_ts)
         ELSE recorded_ts END AS delivered_ts,
    operation = 'delete' AS is_deleted
FROM (
    SELECT
        count(*) AS copies,
        update_id, operation, changed_at, received_at, order_id, customer_id, order_status,
        try_strptime(
            regexp_extract(
                any_value(COLUMNS('^order_.*_(timestamp|at|date)$')),
                '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
            ),
            '%Y-%m-%d %H:%M:%S'
        )
    FROM order_updates
    GROUP BY ALL
) AS parsed (
    copies, update_id, operation, changed_at, received_at, order_id, customer_id, order_status,
    purchase_ts, approved_ts, carrier_ts, recorded_ts, estimated_ts
)
