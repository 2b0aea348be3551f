-- One wide row per order.
-- uses: distinct_orders, billable_items, order_scores, zip_centroids
SELECT
    order_id,
    order_status,
    purchase_ts,
    customer_unique_id,
    customer_state,
    lat AS customer_lat,
    lng AS customer_lng,
    ifnull(units, 0) AS item_count,
    amount AS items_price_total,
    freight AS freight_total,
    paid AS paid_total,
    ifnull(review_count, 0) AS review_count,
    score AS avg_review_score,
    latency_days
FROM distinct_orders
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN zip_centroids ON zip_code_prefix = customer_zip_code_prefix
LEFT JOIN order_scores USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS units, sum(amount) AS amount, sum(freight) AS freight
    FROM billable_items
    GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(value) FILTER (value > 0) AS paid
    FROM (
        SELECT DISTINCT
            *,
            try_cast(regexp_extract(payment_value, '^-?\d+(\.\d+)?$') AS DOUBLE) AS value
        FROM raw_order_payments
    )
    GROUP BY ALL
) USING (order_id)
