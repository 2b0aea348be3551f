-- One row per order.
-- uses: order_rows
SELECT DISTINCT * FROM order_rows
