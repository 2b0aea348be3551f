-- The staged orders after the whole change feed.
-- uses: stg_orders, newest_updates
SELECT DISTINCT *, NULL::BIGINT AS last_update_id
FROM stg_orders
ANTI JOIN newest_updates USING (order_id)
UNION ALL
SELECT
    order_id, customer_id, order_status,
    purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts, update_id
FROM newest_updates
WHERE NOT is_deleted
