-- Orders without a billable item, and whether they had any item row.
-- uses: distinct_orders, billable_items
SELECT
    order_id,
    order_status,
    count(raw_order_items.order_id) AS raw_item_rows,
    if(raw_item_rows = 0, 'no_items', 'all_filtered') AS reason
FROM distinct_orders
ANTI JOIN billable_items USING (order_id)
LEFT JOIN raw_order_items USING (order_id)
GROUP BY order_id, order_status
