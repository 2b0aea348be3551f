-- Each person's two earliest purchase rows.
-- uses: order_rows
SELECT
    customer_unique_id,
    times[1] AS first_purchase_ts_utc,
    times[2] AS second_purchase_ts_utc,
    (times[2]::DATE - times[1]::DATE)::DOUBLE AS days_to_second_purchase,
    len(times) > 1 AS has_second_purchase
FROM (
    SELECT customer_unique_id, list_sort(list(purchase_ts)) AS times
    FROM order_rows
    JOIN raw_customers USING (customer_id)
    WHERE order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')
      AND purchase_ts IS NOT NULL
    GROUP BY ALL
)
