-- Each known person's two earliest purchases, each order once.
-- uses: purchases
SELECT
    customer_unique_id,
    times[1] AS first_purchase_ts_utc,
    times[2] AS second_purchase_ts_utc,
    (times[2]::DATE - times[1]::DATE)::DOUBLE AS days_to_second_purchase,
    len(times) > 1 AS has_second_purchase
FROM (SELECT customer_unique_id, list_sort(list(purchase_ts)) AS times FROM purchases GROUP BY ALL)
