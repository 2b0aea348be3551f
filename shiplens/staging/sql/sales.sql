-- Orders that were paid for, not called off, and have a purchase time.
-- uses: distinct_orders
SELECT *
FROM distinct_orders
WHERE order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')
  AND purchase_ts IS NOT NULL
