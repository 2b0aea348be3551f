-- The number, value and recency of each person's purchases.
-- uses: purchases, billable_items
WITH valued AS (
    SELECT
        *,
        ifnull(billed, 0) AS value,
        purchase_date - min(purchase_date) OVER (PARTITION BY customer_unique_id) AS age
    FROM purchases
    LEFT JOIN (
        SELECT order_id, sum(amount + freight) AS billed FROM billable_items GROUP BY ALL
    ) USING (order_id)
)
SELECT
    customer_unique_id,
    count(*) AS purchase_count,
    min(purchase_ts) AS first_purchase_ts,
    max(purchase_ts) AS last_purchase_ts,
    sum(value) AS lifetime_value,
    avg(value) AS avg_order_value,
    sum(value) FILTER (age < 365) AS first_year_value,
    (SELECT max(purchase_date) FROM purchases) - max(purchase_date) AS recency_days
FROM valued
GROUP BY customer_unique_id
