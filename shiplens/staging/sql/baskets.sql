-- The distinct known products in each order.
-- uses: billable_items
SELECT DISTINCT order_id, product_id FROM billable_items WHERE product_id IS NOT NULL
