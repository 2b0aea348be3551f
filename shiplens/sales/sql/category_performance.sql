-- Revenue, freight, scores and days of the delivered items in each category.
-- uses: billable_items, deliveries, stg_products, order_scores
WITH sold AS (
    SELECT
        *,
        product_category_name_en AS category,
        row_number() OVER (PARTITION BY category, order_id) = 1 AS stands_for_order
    FROM billable_items
    JOIN deliveries USING (order_id)
    LEFT JOIN order_scores USING (order_id)
    LEFT JOIN stg_products USING (product_id)
)
SELECT
    category,
    count(*) AS item_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT seller_id) AS seller_count,
    sum(amount) AS price_total,
    sum(freight) / sum(amount) AS freight_ratio,
    avg(score) FILTER (stands_for_order) AS avg_review_score,
    avg(delivery_days) FILTER (stands_for_order) AS avg_delivery_days
FROM sold
GROUP BY ALL
