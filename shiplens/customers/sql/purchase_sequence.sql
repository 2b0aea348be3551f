-- Each person's purchases, numbered in time order.
-- uses: purchases
SELECT
    order_id,
    customer_unique_id,
    purchase_ts,
    row_number() OVER in_time AS purchase_number,
    purchase_date - lag(purchase_date) OVER in_time AS days_since_previous,
    purchase_date - min(purchase_date) OVER in_time AS days_since_first
FROM purchases
WINDOW in_time AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)
