-- Staged orders.
-- uses: order_rows
SELECT
    order_id,
    customer_id,
    order_status,
    purchase_ts AS order_purchase_ts_utc,
    approved_ts AS order_approved_ts_utc,
    carrier_ts AS order_delivered_carrier_ts_utc,
    delivered_ts AS order_delivered_customer_ts_utc,
    estimated_ts AS order_estimated_delivery_ts_utc
FROM order_rows
