-- Pairs of steps in an order whose recorded times run backwards.
-- uses: distinct_orders
WITH steps (order_id, place, step, happened) AS (
    SELECT order_id, 1, 'purchased', purchase_ts FROM distinct_orders
    UNION ALL SELECT order_id, 2, 'approved', approved_ts FROM distinct_orders
    UNION ALL SELECT order_id, 3, 'carrier', carrier_ts FROM distinct_orders
    UNION ALL SELECT order_id, 4, 'delivered', recorded_ts FROM distinct_orders
    UNION ALL SELECT order_id, 5, 'estimated', estimated_ts FROM distinct_orders
)
SELECT
    order_id,
    earlier.step AS earlier_step,
    later.step AS later_step,
    date_diff('second', later.happened, earlier.happened) AS seconds_backward
FROM steps AS earlier
JOIN steps AS later USING (order_id)
WHERE earlier.place < later.place
  AND later.happened < earlier.happened
  AND (later.step <> 'estimated' OR earlier.step = 'purchased')
