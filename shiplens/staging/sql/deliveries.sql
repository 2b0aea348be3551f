-- One row per delivered order.
-- uses: distinct_orders
SELECT * FROM distinct_orders WHERE order_status = 'delivered'
